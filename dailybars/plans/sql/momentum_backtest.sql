WITH dates AS (
    SELECT max(trade_date) AS rebalance_date FROM adjusted_days
    GROUP BY date_trunc('week', try_cast(trade_date AS DATE))
), prices AS (
    SELECT isin, rebalance_date, max(trade_date) = rebalance_date AS traded,
           arg_max(adjusted_close, trade_date) AS price
    FROM dates JOIN adjusted_days ON trade_date <= rebalance_date GROUP BY isin, rebalance_date
), moves AS (
    SELECT isin, rebalance_date, lead(price) OVER weeks / price - 1 AS gain,
           CASE WHEN traded THEN round(price / lag(price, 4) OVER weeks, 8) END AS momentum
    FROM prices WINDOW weeks AS (PARTITION BY isin ORDER BY rebalance_date)
), sorted AS (
    SELECT *, CASE WHEN momentum IS NOT NULL THEN
        1 + 5 * (row_number() OVER (market ORDER BY momentum NULLS LAST, isin) - 1) // count(momentum) OVER market
    END::INT AS portfolio
    FROM moves WHERE gain IS NOT NULL WINDOW market AS (PARTITION BY rebalance_date)
)
SELECT rebalance_date, portfolio, count(*) AS members,
       count(*) FILTER (portfolio IS DISTINCT FROM previous) AS entered, avg(gain) AS mean_return,
       100 * product(1 + avg(gain)) OVER (PARTITION BY portfolio ORDER BY rebalance_date) AS end_level
FROM (SELECT *, lag(portfolio) OVER (PARTITION BY isin ORDER BY rebalance_date) AS previous FROM sorted)
WHERE portfolio IS NOT NULL GROUP BY rebalance_date, portfolio
