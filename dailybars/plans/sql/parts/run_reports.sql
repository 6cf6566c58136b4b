-- The report of each run over the feed, given the file dates it reads and the files it sees.
SELECT run, isin, trade_date,
       round_even(open_price * 100, 0) / 100 AS opening_price_eur,
       round_even(close_price * 100, 0) / 100 AS closing_price_eur,
       round_even(low_price * 100, 0) / 100 AS minimum_price_eur,
       round_even(high_price * 100, 0) / 100 AS maximum_price_eur,
       total_volume AS daily_traded_volume,
       CASE WHEN isfinite((open_price - previous) / previous * 100)
            THEN round_even((open_price - previous) / previous * 100 * 100, 0) / 100
       END AS change_prev_closing_pct
FROM (
    SELECT *, lag(open_price) OVER (PARTITION BY run, isin ORDER BY trade_date) AS previous
    FROM (
        SELECT run, isin, trade_date,
               first(price ORDER BY bar_time, price) AS open_price,
               last(price ORDER BY bar_time, price) AS close_price,
               min(min_price) AS low_price, max(max_price) AS high_price,
               sum(traded_volume)::BIGINT AS total_volume
        FROM (
            SELECT run, start_price AS price, bar.*
            FROM complete_feed_bars AS bar JOIN (VALUES
                ('first', '2022-03-31', '2022-04-22', TIMESTAMP 'infinity'),
                ('resumed', (SELECT min(calendar_date) FROM run_plan WHERE to_read), '2022-04-22', 'infinity'),
                ('repair', least(
                    (SELECT min(calendar_date) FROM run_plan WHERE to_read),
                    (SELECT min(greatest(file_date::DATE - 1, '2022-03-31'))::VARCHAR FROM late_files)
                ), '2022-04-22', 'infinity'),
                ('20220406_123000', '2022-03-31', '2022-04-06', '2022-04-06 12:30:00'),
                ('20220412_190000', '2022-04-06', '2022-04-12', '2022-04-12 19:00:00'),
                ('20220422_190000', '2022-04-12', '2022-04-22', '2022-04-22 19:00:00')
            ) AS runs (run, first_file, last_file, seen_until)
            ON file_date BETWEEN first_file AND last_file AND delivered_at <= seen_until
            UNION ALL
            SELECT 'end_prices', end_price, * FROM feed_bars
            WHERE file_date BETWEEN '2022-04-04' AND '2022-04-22'
              AND COLUMNS(['isin', 'trade_date', 'bar_time', 'start_price', 'end_price',
                           'min_price', 'max_price', 'traded_volume']) IS NOT NULL
        )
        GROUP BY ALL
    )
)
WHERE trade_date >= '2022-04-01'
