SELECT *, try_strptime(trade_date || ' ' || bar_time, '%Y-%m-%d %H:%M') AS moment
FROM complete_bars
WHERE regexp_full_match(trade_date, '\d{4}-\d\d-\d\d') AND try_cast(trade_date AS DATE) IS NOT NULL
  AND regexp_full_match(bar_time, '([01]\d|2[0-3]):[0-5]\d')
  AND least(start_price, end_price, min_price, max_price) > 0
  AND isfinite(greatest(start_price, end_price, min_price, max_price))
  AND traded_volume >= 0
