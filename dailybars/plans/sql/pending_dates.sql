SELECT calendar_date, recorded, to_read, to_read AND is_due AS to_record FROM run_plan
