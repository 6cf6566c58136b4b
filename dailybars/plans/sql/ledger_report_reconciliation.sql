SELECT trade_date, count(marked) AS ledger_rows, count(DISTINCT report_key) AS reports,
       count(report_key) AS report_rows, count(DISTINCT isin) AS securities,
       max(report_key) AS latest_report_key,
       CASE WHEN reports = 0 THEN 'ledger_only'
            WHEN ledger_rows = 0 THEN 'report_only' ELSE 'both' END AS finding
FROM (
    SELECT * FROM published_reports
    UNION ALL BY NAME SELECT calendar_date AS trade_date, true AS marked FROM ledger_days
)
GROUP BY trade_date
