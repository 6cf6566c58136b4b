SELECT isin, trade_date, bar_time, start_price, median_price, day_bars
FROM sound_bars JOIN (
    SELECT *, (prices[(day_bars + 1) // 2] + prices[day_bars // 2 + 1]) / 2 AS median_price
    FROM (
        SELECT isin, trade_date, list(start_price ORDER BY start_price) AS prices, count(*) AS day_bars
        FROM sound_bars GROUP BY ALL
    )
) USING (isin, trade_date)
WHERE day_bars >= 3 AND (start_price > 2 * median_price OR start_price < median_price / 2)
