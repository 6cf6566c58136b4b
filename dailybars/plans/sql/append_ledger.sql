SELECT * FROM stored_ledger
UNION ALL SELECT calendar_date, '2022-04-22 190000' FROM run_plan WHERE is_due
