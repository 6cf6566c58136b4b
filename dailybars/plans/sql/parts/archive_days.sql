-- Unrounded days over each selection of the complete bars that some report is made from.
SELECT *, lag(open_price) OVER (PARTITION BY selection, isin ORDER BY trade_date) AS previous_open
FROM (
    SELECT selection, isin, trade_date,
           first(start_price ORDER BY bar_time, start_price) AS open_price,
           last(start_price ORDER BY bar_time, start_price) AS close_price,
           min(min_price) AS low_price, max(max_price) AS high_price,
           sum(traded_volume)::BIGINT AS total_volume, count(*) AS bar_count
    FROM (
        SELECT 'all' AS selection, * FROM complete_bars
        UNION ALL SELECT 'early', * FROM complete_bars WHERE delivered_at < '2022-03-15 12:30:00'
        UNION ALL SELECT 'on_time', * FROM complete_bars WHERE trade_date = strftime(delivered_at, '%Y-%m-%d')
        UNION ALL SELECT 'latest', * FROM complete_bars QUALIFY 1 = row_number() OVER (
            PARTITION BY isin, security_id, trade_date, bar_time
            ORDER BY (delivered_at, traded_volume, start_price, end_price, min_price, max_price) DESC)
    )
    GROUP BY ALL
)
