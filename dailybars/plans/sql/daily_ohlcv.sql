SELECT isin, trade_date, open_price, close_price, low_price, high_price, total_volume
FROM archive_days WHERE selection = 'all'
