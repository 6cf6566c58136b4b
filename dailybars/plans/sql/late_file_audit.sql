SELECT file_key, file_date, delivered_at, last_processed_at,
       count(traded_volume) AS missed_bars, coalesce(sum(traded_volume), 0)::BIGINT AS missed_volume
FROM late_files LEFT JOIN (SELECT file_key, traded_volume FROM complete_feed_bars) USING (file_key)
GROUP BY ALL
