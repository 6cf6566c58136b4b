SELECT * EXCLUDE (closing_price, previous_opening_price) FROM priced_bars
