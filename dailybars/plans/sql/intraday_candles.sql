SELECT width_minutes, isin, time_bucket(to_minutes(width_minutes), moment) AS window_start,
       first(start_price ORDER BY bar_time, start_price) AS open_price,
       last(start_price ORDER BY bar_time, start_price) AS close_price,
       min(min_price) AS low_price, max(max_price) AS high_price,
       sum(traded_volume)::BIGINT AS total_volume, count(*) AS bar_count
FROM (SELECT *, unnest([15, 60]) AS width_minutes FROM sound_bars) GROUP BY ALL
