SELECT * EXCLUDE (factor_move),
       CASE WHEN adjusted_move BETWEEN 0.8 AND 1.25 THEN 'split_confirmed'
            WHEN factor_move NOT BETWEEN 0.8 AND 1.25 THEN 'split_mismatch'
            WHEN level_move BETWEEN 0.8 AND 1.25 THEN 'passing_jump'
            ELSE 'unexplained_jump' END AS finding
FROM (
    SELECT isin, trade_date,
           close_price / lag(close_price) OVER days AS raw_move,
           adjusted_close / lag(adjusted_close) OVER days AS adjusted_move,
           split_factor / lag(split_factor) OVER days AS factor_move,
           median(adjusted_close) OVER (days ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               / median(adjusted_close) OVER (days ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS level_move
    FROM adjusted_days WINDOW days AS (PARTITION BY isin ORDER BY trade_date)
)
WHERE raw_move NOT BETWEEN 0.8 AND 1.25 OR adjusted_move NOT BETWEEN 0.8 AND 1.25
