SELECT calendar_date FROM run_plan WHERE is_due AND NOT recorded
