SELECT file_key, column_position::INT AS column_position, column_name,
       count(content) AS present_values, count(line_id) - count(content) AS missing_values,
       CASE WHEN count(content) = 0 THEN 'empty'
            WHEN count(as_bigint) FILTER (content NOT LIKE '%.%') = count(line_id) THEN 'bigint'
            WHEN count(as_double) = count(content) THEN 'double'
            ELSE 'string' END AS inferred_type,
       list_has_all(list(column_name) OVER (PARTITION BY file_key), ['ISIN', 'Mnemonic', 'Date', 'Time',
           'StartPrice', 'EndPrice', 'MinPrice', 'MaxPrice', 'TradedVolume']) AS header_complete
FROM feed_headers LEFT JOIN feed_values USING (file_key, column_position, column_name)
GROUP BY file_key, column_position, column_name
