SELECT *, coalesce(trend <> 'flat' AND trend <> lag(trend) OVER (PARTITION BY isin ORDER BY trade_date), false)
    AS crossed
FROM (
    SELECT isin, trade_date, close_price,
           if(len(recent) >= 5, list_avg(recent[-5:]), NULL) AS mean_5,
           if(len(recent) = 20, list_avg(recent), NULL) AS mean_20,
           mean_20 - 2 * list_stddev_pop(recent) AS lower_band,
           mean_20 + 2 * list_stddev_pop(recent) AS upper_band,
           CASE WHEN mean_5 > mean_20 * (1 + 1e-9) THEN 'up' WHEN mean_5 < mean_20 * (1 - 1e-9) THEN 'down'
                WHEN mean_20 IS NOT NULL THEN 'flat' END AS trend
    FROM (
        SELECT *, list(close_price) OVER (PARTITION BY isin ORDER BY trade_date ROWS 19 PRECEDING) AS recent
        FROM sound_days
    )
)
