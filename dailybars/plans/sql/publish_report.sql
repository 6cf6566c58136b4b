SELECT 'report1/daily_report1_20220422_190000.parquet' AS report_key, * FROM full_report
