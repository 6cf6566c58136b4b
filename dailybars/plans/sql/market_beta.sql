SELECT isin, count(*) AS observations,
       CASE WHEN min(market) = max(market) THEN NULL WHEN min(daily_return) = max(daily_return) THEN 0
            ELSE regr_slope(daily_return, market) END AS beta,
       avg(daily_return) - beta * avg(market) AS alpha,
       CASE WHEN min(market) < max(market) AND min(daily_return) < max(daily_return)
            THEN corr(daily_return, market) END AS correlation
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market FROM day_returns)
GROUP BY isin HAVING count(*) >= 20
