WITH archived AS (
    SELECT isin, mnemonic, security_id, trade_date, bar_time, COLUMNS('_price$'), traded_volume
    FROM complete_bars
), fed AS (
    SELECT isin, mnemonic, security_id, trade_date, bar_time, COLUMNS('_price$'), traded_volume
    FROM complete_feed_bars WHERE file_date IS NOT NULL
)
SELECT isin, trade_date, count(*) FILTER (sign = 1) AS archive_only_bars,
       count(*) FILTER (sign = -1) AS feed_only_bars, sum(sign * traded_volume)::BIGINT AS archive_excess_volume
FROM (
    SELECT *, 1 AS sign FROM (SELECT * FROM archived EXCEPT ALL SELECT * FROM fed)
    UNION ALL SELECT *, -1 FROM (SELECT * FROM fed EXCEPT ALL SELECT * FROM archived)
)
WHERE trade_date BETWEEN '2022-03-30' AND '2022-03-31'
GROUP BY ALL
