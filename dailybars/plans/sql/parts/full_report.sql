SELECT * EXCLUDE (selection) FROM archive_reports WHERE selection = 'all' AND trade_date >= '2022-01-04'
