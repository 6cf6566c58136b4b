SELECT * FROM stored_ledger
