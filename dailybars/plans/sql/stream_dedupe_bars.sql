SELECT isin, mnemonic, trade_date, bar_time, start_price, end_price, min_price, max_price, traded_volume,
       security_id, min(delivered_at) AS first_delivered_at
FROM complete_bars GROUP BY ALL
