SELECT isin, trade_date,
       last(start_price ORDER BY bar_time, start_price) AS close_price,
       min(min_price) AS low_price, max(max_price) AS high_price,
       sum(traded_volume)::BIGINT AS total_volume,
       sum(start_price * traded_volume) AS turnover
FROM sound_bars GROUP BY ALL
