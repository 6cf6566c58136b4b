SELECT isin, trade_date, round_even(COLUMNS('_price$') * 100, 0) / 100, total_volume
FROM archive_days WHERE selection = 'all'
