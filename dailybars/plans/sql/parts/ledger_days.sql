SELECT source_data[:10] AS calendar_date, datetime_of_processing AS stamp FROM load_ledger
WHERE regexp_matches(source_data, '^\d{4}-\d\d-\d\d') AND try_cast(source_data[:10] AS DATE) IS NOT NULL
