SELECT wanted.isin, calendar_date, trade_date AS price_date, close_price,
       (calendar_date::DATE - trade_date::DATE)::INT AS stale_days,
       if(calendar_date = trade_date, total_volume, 0) AS total_volume
FROM (
    SELECT isin, strftime(day, '%Y-%m-%d') AS calendar_date
    FROM (SELECT DISTINCT isin FROM sound_days),
         generate_series(DATE '2022-01-03', DATE '2022-03-31', INTERVAL 1 DAY) AS days (day)
) AS wanted
ASOF JOIN sound_days AS traded ON wanted.isin = traded.isin AND calendar_date >= trade_date
