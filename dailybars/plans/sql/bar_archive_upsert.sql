SELECT isin, mnemonic, trade_date, bar_time, start_price, end_price, min_price, max_price, traded_volume,
       security_id, delivered_at
FROM (
    SELECT * FROM complete_bars
    UNION ALL BY NAME SELECT * FROM complete_feed_bars WHERE file_date IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY isin, security_id, trade_date, bar_time
    ORDER BY (delivered_at, traded_volume, start_price, end_price, min_price, max_price, mnemonic) DESC)
