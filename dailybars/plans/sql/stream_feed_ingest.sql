SELECT file_key, isin, trade_date, count(*) AS bar_count, sum(traded_volume)::BIGINT AS total_volume,
       min(bar_time) AS first_time, max(bar_time) AS last_time
FROM complete_feed_bars WHERE file_date IS NOT NULL GROUP BY ALL
