WITH troughs AS (
    SELECT * FROM (
        SELECT isin, trade_date AS trough_date, close_price AS trough_close,
               max(close_price) OVER (PARTITION BY isin ORDER BY trade_date) AS peak_close
        FROM sound_days
    )
    WHERE trough_close < peak_close
    QUALIFY 1 = row_number() OVER (PARTITION BY isin ORDER BY 1 - trough_close / peak_close DESC, trough_date)
)
SELECT isin, coalesce(1 - trough_close / peak_close, 0) AS max_drawdown,
       min(trade_date) FILTER (close_price = peak_close) AS peak_date, peak_close, trough_date, trough_close,
       min(trade_date) FILTER (trade_date > trough_date AND close_price >= peak_close) AS recovery_date
FROM sound_days LEFT JOIN troughs USING (isin)
GROUP BY isin, peak_close, trough_date, trough_close
