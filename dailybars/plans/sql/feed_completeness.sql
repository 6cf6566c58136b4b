SELECT file_date, file_hour::INT AS file_hour,
       CASE WHEN delivered_at IS NULL THEN 'absent'
            WHEN file_key NOT IN (SELECT file_key FROM feed_lines WHERE line_text <> '') THEN 'empty'
            WHEN bar_count IS NULL THEN 'unusable' ELSE 'ok' END AS file_state,
       coalesce(bar_count, 0) AS complete_bars, coalesce(isins, 0) AS securities,
       floor(date_diff('microsecond', day + to_hours(file_hour + 1), delivered_at) / 1e6)::BIGINT AS delay_seconds
FROM (
    SELECT day, strftime(day, '%Y-%m-%d') AS file_date, file_hour,
           printf('%s/%s_BARS_%02d.csv', file_date, file_date, file_hour) AS file_key
    FROM generate_series(DATE '2022-03-30', DATE '2022-04-22', INTERVAL 1 DAY) AS days (day),
         generate_series(8, 16) AS hours (file_hour)
    WHERE isodow(day) <= 5
)
LEFT JOIN feed_files USING (file_key)
LEFT JOIN (
    SELECT file_key, count(*) AS bar_count, count(DISTINCT isin) AS isins FROM complete_feed_bars GROUP BY ALL
) USING (file_key)
