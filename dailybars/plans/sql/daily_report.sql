SELECT * FROM full_report
