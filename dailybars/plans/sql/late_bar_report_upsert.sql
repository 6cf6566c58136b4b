WITH stored AS (SELECT * EXCLUDE (selection) FROM archive_reports WHERE selection = 'early')
SELECT merged.*,
       CASE WHEN stored.isin IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM full_report AS merged LEFT JOIN stored
ON merged.isin = stored.isin AND merged.trade_date = stored.trade_date
