SELECT * FROM bars
WHERE isin IS NOT NULL AND mnemonic IS NOT NULL AND trade_date IS NOT NULL
  AND bar_time IS NOT NULL AND traded_volume IS NOT NULL
  AND NOT (isnan(start_price) OR isnan(end_price) OR isnan(min_price) OR isnan(max_price))
