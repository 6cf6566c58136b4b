SELECT isin, trade_date, open_price, previous_open, if(isfinite(change), change, NULL) AS change_pct
FROM (SELECT *, (open_price - previous_open) / previous_open * 100 AS change FROM archive_days)
WHERE selection = 'all'
