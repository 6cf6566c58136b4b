SELECT key_prefix, file_key, size_bytes
FROM (
    SELECT file_key, (strlen(header_line) + 1 + coalesce(sum(strlen(line_text) + 1), 0))::BIGINT AS size_bytes
    FROM feed_files LEFT JOIN feed_lines USING (file_key) GROUP BY file_key, header_line
) JOIN (SELECT unnest(['2022-', '2022-04-11', '2022-04-11/', 'staging/', '2022-04-16']) AS key_prefix)
ON starts_with(file_key, key_prefix)
