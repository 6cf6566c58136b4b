SELECT * FROM feed_bars
WHERE COLUMNS(['isin', 'mnemonic', 'trade_date', 'bar_time', 'start_price', 'end_price',
               'min_price', 'max_price', 'traded_volume']) IS NOT NULL
