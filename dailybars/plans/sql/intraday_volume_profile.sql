SELECT *, total_volume / nullif(sum(total_volume) OVER (PARTITION BY isin), 0) AS volume_share,
       sum(total_volume) OVER (PARTITION BY isin ORDER BY slot_start)
           / nullif(sum(total_volume) OVER (PARTITION BY isin), 0) AS cumulative_share
FROM (
    SELECT isin, strftime(time_bucket(INTERVAL 30 MINUTE, moment), '%H:%M') AS slot_start,
           sum(traded_volume)::BIGINT AS total_volume, count(DISTINCT trade_date) AS traded_days
    FROM sound_bars GROUP BY ALL
)
