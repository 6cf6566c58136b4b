SELECT isin, trade_date, raw_return, greatest(-0.2, least(0.2, raw_return)) AS daily_return
FROM (
    SELECT *, close_price / lag(close_price) OVER (PARTITION BY isin ORDER BY trade_date) - 1 AS raw_return
    FROM sound_days
)
WHERE raw_return IS NOT NULL
