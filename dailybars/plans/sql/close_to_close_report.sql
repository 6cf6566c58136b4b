SELECT *, (close_price - previous_close) / previous_close * 100 AS change_pct,
       (open_price - previous_close) / previous_close * 100 AS overnight_pct
FROM (
    SELECT *, lag(trade_date) OVER days AS previous_date, lag(close_price) OVER days AS previous_close
    FROM (
        SELECT isin, trade_date,
               first(start_price ORDER BY bar_time, start_price, end_price) AS open_price,
               last(end_price ORDER BY bar_time, start_price, end_price) AS close_price,
               sum(traded_volume)::BIGINT AS total_volume
        FROM sound_bars GROUP BY ALL
    )
    WINDOW days AS (PARTITION BY isin ORDER BY trade_date)
)
