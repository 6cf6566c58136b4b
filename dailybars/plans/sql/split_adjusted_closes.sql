WITH without_spikes AS (
    SELECT isin, trade_date, close_price AS price FROM sound_days
    WINDOW days AS (PARTITION BY isin ORDER BY trade_date)
    QUALIFY (lag(price) OVER days / price NOT BETWEEN 0.8 AND 1.25
        AND price / lead(price) OVER days NOT BETWEEN 0.8 AND 1.25
        AND lag(price) OVER days / lead(price) OVER days BETWEEN 0.8 AND 1.25) IS NOT TRUE
), without_single_days AS (
    SELECT * FROM without_spikes WINDOW days AS (PARTITION BY isin ORDER BY trade_date)
    QUALIFY lag(price) OVER days / price BETWEEN 0.8 AND 1.25
         OR price / lead(price) OVER days BETWEEN 0.8 AND 1.25
), levels AS (
    SELECT *, count(*) FILTER (jump NOT BETWEEN 0.8 AND 1.25) OVER (PARTITION BY isin ORDER BY trade_date) AS level
    FROM (SELECT *, lag(price) OVER (PARTITION BY isin ORDER BY trade_date) / price AS jump FROM without_single_days)
), jumps AS (
    SELECT isin, trade_date, lag(price) OVER (PARTITION BY isin ORDER BY trade_date) / price AS jump
    FROM (SELECT * FROM levels QUALIFY level = 0 OR count(*) OVER (PARTITION BY isin, level) >= 3)
), splits AS (
    SELECT isin, trade_date, pow(list_filter(
        list_transform([pow(10, floor(log10(size))), 5, 1, 0.5], lambda step: round(size / step) * step),
        lambda ratio: abs(size - ratio) <= 0.1 * ratio)[1], sign(jump - 1)) AS split_ratio
    FROM (SELECT *, greatest(jump, 1 / jump) AS size FROM jumps WHERE jump NOT BETWEEN 0.8 AND 1.25)
)
SELECT isin, trade_date, close_price, split_ratio, close_price / coalesce(product(split_ratio) OVER (
    PARTITION BY isin ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
), 1) AS adjusted_close
FROM sound_days LEFT JOIN splits USING (isin, trade_date)
