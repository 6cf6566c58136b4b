SELECT grouping_level, currency,
       if(grouping_level LIKE 'type%', security_type, NULL) AS security_type,
       if(grouping_level LIKE '%month', trade_date[:7], NULL) AS trade_month,
       sum(start_price * traded_volume) AS turnover, sum(traded_volume)::BIGINT AS total_volume,
       coalesce(sum(number_of_trades), 0)::BIGINT AS trades, count(DISTINCT isin) AS securities
FROM (SELECT *, unnest(['type_month', 'type', 'month', 'total']) AS grouping_level FROM sound_bars)
GROUP BY 1, 2, 3, 4
