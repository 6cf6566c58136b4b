SELECT * EXCLUDE (line_id, file_date, delivered_at), delivered_at FROM feed_bars WHERE file_date IS NOT NULL
UNION ALL BY NAME SELECT * FROM bars
