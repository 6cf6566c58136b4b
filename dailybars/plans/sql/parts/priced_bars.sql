SELECT isin, mnemonic, trade_date, bar_time, start_price, end_price, min_price, max_price, traded_volume,
       open_price AS opening_price, close_price AS closing_price, previous_open AS previous_opening_price
FROM complete_bars JOIN archive_days USING (isin, trade_date) WHERE selection = 'all'
