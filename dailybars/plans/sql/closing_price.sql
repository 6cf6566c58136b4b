SELECT * EXCLUDE (opening_price, previous_opening_price) FROM priced_bars
