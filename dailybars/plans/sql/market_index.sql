SELECT trade_date, count(daily_return) AS members,
       100 * product(1 + coalesce(avg(daily_return), 0)) OVER (ORDER BY trade_date) AS equal_level,
       100 * product(1 + coalesce(sum(daily_return * weight) / nullif(sum(weight), 0), 0))
           OVER (ORDER BY trade_date) AS weighted_level
FROM (SELECT *, lag(turnover) OVER (PARTITION BY isin ORDER BY trade_date) AS weight FROM sound_days)
LEFT JOIN day_returns USING (isin, trade_date)
GROUP BY trade_date
