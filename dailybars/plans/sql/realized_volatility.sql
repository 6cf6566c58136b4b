SELECT isin, trade_date, count(move) AS moves,
       sqrt(sum(move * move)) AS volatility, max(abs(move)) AS largest_move
FROM (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY isin, trade_date ORDER BY slot)) AS move
    FROM (
        SELECT isin, trade_date, time_bucket(INTERVAL 5 MINUTE, moment) AS slot,
               last(start_price ORDER BY bar_time, start_price) AS price
        FROM sound_bars GROUP BY ALL
    )
)
GROUP BY ALL
