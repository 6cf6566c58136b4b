SELECT isin, trade_date, open_price, previous_open
FROM archive_days WHERE selection = 'all' AND trade_date >= '2022-03-01'
