-- The fields of every header and of every non-empty line that keeps the quoting rule.
SELECT file_key, line_id, generate_subscripts(fields, 1) AS column_position, len(fields) AS width,
       unnest(list_transform(fields, lambda field:
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END)) AS cell
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM (
        SELECT file_key, line_id, line_text FROM feed_lines WHERE line_text <> ''
        UNION ALL SELECT file_key, NULL, header_line FROM feed_files
    )
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
)
