SELECT * FROM priced_bars
