SELECT isin, trade_date, arg_max(COLUMNS('_eur$|_volume$'), report_key),
       arg_max(change_prev_closing_pct, report_key)
           FILTER (isfinite(change_prev_closing_pct)) AS change_prev_closing_pct,
       max(report_key) AS report_key, count(*) AS versions
FROM published_reports GROUP BY isin, trade_date
