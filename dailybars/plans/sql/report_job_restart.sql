SELECT trade_date, coalesce(reports, 0)::BIGINT AS reports, coalesce(report_rows, 0) AS report_rows,
       coalesce(report_volume, 0)::BIGINT AS report_volume,
       (new_stamp IS NOT NULL)::BIGINT AS new_ledger_rows, new_stamp
FROM (
    SELECT trade_date, 2 AS reports, 2 * count(*) AS report_rows, 2 * sum(daily_traded_volume) AS report_volume
    FROM run_reports WHERE run = 'resumed' GROUP BY trade_date
) FULL JOIN (
    SELECT calendar_date AS trade_date, '2022-04-22 192000' AS new_stamp FROM run_plan WHERE to_read AND is_due
) USING (trade_date)
