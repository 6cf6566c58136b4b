SELECT calendar_date, recorded,
       coalesce(day >= min(day) FILTER (NOT recorded AND day >= '2022-04-01') OVER () - 1, false) AS to_read,
       day >= '2022-04-01' AS is_due
FROM (
    SELECT moment::DATE AS day, strftime(moment, '%Y-%m-%d') AS calendar_date,
           strftime(moment, '%Y-%m-%d') IN (SELECT calendar_date FROM ledger_days) AS recorded
    FROM generate_series(DATE '2022-03-31', DATE '2022-04-22', INTERVAL 1 DAY) AS days (moment)
)
