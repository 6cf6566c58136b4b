SELECT isin, trade_date, opening_price_eur AS first_price, closing_price_eur AS last_price,
       minimum_price_eur AS low_price, maximum_price_eur AS high_price,
       daily_traded_volume AS total_volume, change_prev_closing_pct AS change_pct
FROM run_reports WHERE run = 'end_prices' AND trade_date >= '2022-04-05'
