SELECT trade_date, count(*) AS bar_count, count(*) FILTER (delay > 120) AS late_bars,
       quantile_disc(delay, 0.5) AS median_minutes, quantile_disc(delay, 0.99) AS p99_minutes,
       max(delay) AS longest_minutes
FROM (SELECT *, ceil(date_diff('microsecond', moment, delivered_at) / 6e7)::BIGINT AS delay FROM sound_bars)
GROUP BY trade_date
