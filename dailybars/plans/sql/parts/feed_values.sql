-- One row per header field and line that fits its header.
SELECT file_key, line_id, column_position, column_name,
       CASE WHEN cell NOT IN (
           '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN cell END AS content,
       CASE WHEN regexp_full_match(content, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(content AS DOUBLE) END AS as_double,
       CASE WHEN regexp_full_match(content, ' *[+-]?\d+(\.0)? *')
            THEN try_cast(content AS BIGINT) END AS as_bigint
FROM (
    SELECT file_key, line.line_id, header.column_position, header.column_name
    FROM feed_headers AS header JOIN feed_cells AS line USING (file_key)
    WHERE line.line_id IS NOT NULL AND line.column_position = 1 AND line.width <= header.width
) LEFT JOIN feed_cells USING (file_key, line_id, column_position)
