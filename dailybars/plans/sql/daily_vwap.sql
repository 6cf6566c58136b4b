SELECT isin, trade_date, total_volume, turnover, turnover / nullif(total_volume, 0) AS vwap, twap
FROM sound_days JOIN (
    SELECT isin, trade_date, sum(price * held) / sum(held) AS twap
    FROM (
        SELECT isin, trade_date, max(start_price) AS price,
               coalesce(date_diff('minute', moment, lead(moment) OVER in_day), 1) AS held
        FROM sound_bars GROUP BY isin, trade_date, moment
        WINDOW in_day AS (PARTITION BY isin, trade_date ORDER BY moment)
    )
    GROUP BY ALL
) USING (isin, trade_date)
