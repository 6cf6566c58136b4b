SELECT * FROM (
    SELECT isin, mnemonic, trade_date, bar_time, start_price, end_price, min_price, max_price, traded_volume,
           CASE WHEN isin || mnemonic || trade_date || bar_time || traded_volume IS NULL OR coalesce(
                    isnan(start_price) OR isnan(end_price) OR isnan(min_price) OR isnan(max_price), true)
                    THEN 'incomplete'
                WHEN NOT regexp_full_match(isin, '[A-Z]{2}[A-Z0-9]{9}\d') THEN 'bad_isin'
                WHEN NOT regexp_full_match(trade_date, '\d{4}-\d\d-\d\d')
                    OR try_cast(trade_date AS DATE) IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(bar_time, '([01]\d|2[0-3]):[0-5]\d') THEN 'bad_time'
                WHEN least(start_price, end_price, min_price, max_price) <= 0
                    OR isinf(greatest(start_price, end_price, min_price, max_price)) THEN 'bad_price'
                WHEN traded_volume < 0 THEN 'bad_volume'
                WHEN least(start_price, end_price) < min_price
                    OR greatest(start_price, end_price) > max_price THEN 'bad_range'
           END AS reason
    FROM bars
)
WHERE reason IS NOT NULL
