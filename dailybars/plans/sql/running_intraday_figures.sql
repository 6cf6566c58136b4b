SELECT DISTINCT isin, trade_date, bar_time, price, running_low, running_high, running_volume,
       (price - opening) / opening * 100 AS change_from_open_pct
FROM (
    SELECT *, max(start_price) OVER (PARTITION BY isin, moment) AS price,
           min(min_price) OVER so_far AS running_low, max(max_price) OVER so_far AS running_high,
           (sum(traded_volume) OVER so_far)::BIGINT AS running_volume,
           first_value(start_price) OVER (
               PARTITION BY isin, trade_date ORDER BY bar_time, start_price) AS opening
    FROM sound_bars WINDOW so_far AS (PARTITION BY isin, trade_date ORDER BY bar_time)
)
