SELECT isin, min(moment) AS burst_start, max(moment) AS burst_end, count(*) AS bar_count,
       sum(traded_volume)::BIGINT AS total_volume, min(min_price) AS low_price, max(max_price) AS high_price
FROM (
    SELECT *, count(*) FILTER (moment > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY isin ORDER BY moment) AS burst
    FROM (SELECT *, lag(moment) OVER (PARTITION BY isin ORDER BY moment) AS previous FROM timely_bars)
)
GROUP BY isin, burst
