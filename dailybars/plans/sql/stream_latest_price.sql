SELECT isin, trade_date, bar_time, close_price AS last_price, total_volume AS day_volume,
       lag(close_price) OVER (PARTITION BY isin ORDER BY trade_date) AS previous_close
FROM sound_days
JOIN (SELECT isin, trade_date, max(bar_time) AS bar_time FROM sound_bars GROUP BY ALL) USING (isin, trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY isin)
