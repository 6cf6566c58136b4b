WITH ranked AS (
    SELECT *, row_number() OVER places AS place,
           turnover_eur / nullif(sum(turnover_eur) OVER (PARTITION BY month), 0) AS market_share,
           sum(turnover_eur) OVER places
               / nullif(sum(turnover_eur) OVER (PARTITION BY month), 0) AS cumulative_share
    FROM (
        SELECT date_trunc('month', moment) AS month, isin,
               sum(floor(start_price * traded_volume)::BIGINT)::BIGINT AS turnover_eur
        FROM sound_bars WHERE currency = 'EUR' GROUP BY ALL
    )
    WINDOW places AS (PARTITION BY month ORDER BY turnover_eur DESC, isin)
)
SELECT strftime(ranked.month, '%Y-%m') AS trade_month, ranked.* EXCLUDE (month), earlier.place AS previous_place
FROM ranked LEFT JOIN ranked AS earlier
ON ranked.isin = earlier.isin AND ranked.month = earlier.month + INTERVAL 1 MONTH
