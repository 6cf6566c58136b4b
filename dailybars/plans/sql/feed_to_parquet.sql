SELECT file_key, count(line_id) AS total_lines,
       count(*) FILTER (line_text = '') AS empty_lines,
       count(*) FILTER (line_text <> '' AND is_bar IS NULL) AS bad_lines,
       count(is_bar) - count(traded_volume) AS unsound_bars,
       count(traded_volume) AS stored_bars, coalesce(sum(traded_volume), 0)::BIGINT AS stored_volume
FROM feed_files
LEFT JOIN feed_lines USING (file_key)
LEFT JOIN (SELECT line_id, true AS is_bar FROM feed_bars) USING (line_id)
LEFT JOIN (
    SELECT line_id, traded_volume FROM complete_feed_bars
    WHERE regexp_full_match(trade_date, '\d{4}-\d\d-\d\d') AND try_cast(trade_date AS DATE) IS NOT NULL
      AND regexp_full_match(bar_time, '([01]\d|2[0-3]):[0-5]\d') AND traded_volume >= 0
      AND least(start_price, end_price, min_price, max_price) > 0
      AND isfinite(greatest(start_price, end_price, min_price, max_price))
) USING (line_id)
GROUP BY file_key
