SELECT strftime(unnest(generate_series(min(day) - 1, max(day), INTERVAL 1 DAY)), '%Y-%m-%d') AS calendar_date
FROM (
    SELECT try_cast(trade_date AS DATE) AS day FROM bars
    WHERE regexp_full_match(trade_date, '\d{4}-\d\d-\d\d')
)
