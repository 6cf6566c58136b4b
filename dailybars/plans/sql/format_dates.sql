SELECT DISTINCT delivered_at, strftime(delivered_at, '%Y-%m-%d') AS run_date,
       strftime(delivered_at, '%Y-%m-%d %H%M%S') AS ledger_stamp,
       strftime(delivered_at, '%Y%m%d_%H%M%S') AS report_stamp
FROM bars
