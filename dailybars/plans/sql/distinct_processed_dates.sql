SELECT DISTINCT calendar_date FROM ledger_days
