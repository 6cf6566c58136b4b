SELECT time_bucket(INTERVAL 15 MINUTE, moment) - to_minutes(earlier) AS window_start, security_type,
       count(*) AS bar_count, sum(start_price * traded_volume) AS turnover_eur,
       count(DISTINCT isin) AS securities
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM sound_bars WHERE currency = 'EUR')
GROUP BY ALL
