SELECT isin, trade_date, raw_return AS daily_return, -recent[2] AS value_at_risk,
       -(recent[1] + recent[2]) / 2 AS expected_shortfall, raw_return < recent[2] AS breached
FROM (
    SELECT *, list_sort(list(raw_return) OVER (
        PARTITION BY isin ORDER BY trade_date ROWS BETWEEN 40 PRECEDING AND 1 PRECEDING)) AS recent
    FROM day_returns
)
WHERE len(recent) = 40
