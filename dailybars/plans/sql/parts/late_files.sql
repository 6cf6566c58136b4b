SELECT file_key, file_date, delivered_at, last_processed_at
FROM feed_files JOIN (
    SELECT calendar_date AS file_date,
           max(try_strptime(replace(stamp, ':', ''), '%Y-%m-%d %H%M%S')) AS last_processed_at
    FROM ledger_days WHERE regexp_full_match(stamp, '\d{4}-\d\d-\d\d (\d{6}|\d\d:\d\d:\d\d)') GROUP BY ALL
) ON starts_with(file_key, file_date) AND delivered_at > last_processed_at
