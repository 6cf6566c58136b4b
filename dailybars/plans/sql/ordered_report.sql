SELECT * FROM full_report ORDER BY isin, trade_date
