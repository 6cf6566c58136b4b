SELECT isin, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missed_days,
       last_traded, resumed_on
FROM (
    SELECT isin, trade_date, close_price,
           max(if(close_price > 0, trade_date, NULL))
               OVER (PARTITION BY isin ORDER BY trade_date) AS last_traded,
           min(if(close_price > 0, trade_date, NULL))
               OVER (PARTITION BY isin ORDER BY trade_date DESC) AS resumed_on
    FROM (SELECT * FROM (SELECT DISTINCT isin FROM sound_days), (SELECT DISTINCT trade_date FROM sound_days))
    LEFT JOIN sound_days USING (isin, trade_date)
)
WHERE close_price IS NULL AND last_traded IS NOT NULL
GROUP BY ALL
