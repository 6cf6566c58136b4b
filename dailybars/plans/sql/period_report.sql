SELECT *, (open_price - lag(open_price) OVER periods) / lag(open_price) OVER periods * 100 AS change_pct
FROM (
    SELECT period_type, isin, strftime(date_trunc(period_type, moment), '%Y-%m-%d') AS period_start,
           first(start_price ORDER BY moment, start_price) AS open_price,
           last(start_price ORDER BY moment, start_price) AS close_price,
           min(min_price) AS low_price, max(max_price) AS high_price,
           sum(traded_volume)::BIGINT AS total_volume, count(DISTINCT trade_date) AS traded_days
    FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM sound_bars) GROUP BY ALL
)
WINDOW periods AS (PARTITION BY period_type, isin ORDER BY period_start)
