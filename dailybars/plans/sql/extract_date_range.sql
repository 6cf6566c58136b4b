SELECT * EXCLUDE (line_id, delivered_at, file_date) FROM feed_bars
WHERE file_date BETWEEN '2022-03-31' AND '2022-04-22'
