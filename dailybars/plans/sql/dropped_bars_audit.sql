SELECT trade_date, count(*) AS total_bars, count(*) FILTER (dropped) AS dropped_bars,
       coalesce(sum(traded_volume) FILTER (dropped), 0)::BIGINT AS dropped_volume,
       count(*) - count(isin) AS missing_isin, count(*) - count(mnemonic) AS missing_mnemonic,
       count(*) - count(bar_time) AS missing_time, count(*) FILTER (no_price) AS missing_price,
       count(*) - count(traded_volume) AS missing_volume,
       count(DISTINCT isin) - count(DISTINCT isin) FILTER (NOT dropped) AS lost_securities
FROM (
    SELECT *,
           coalesce(isnan(start_price) OR isnan(end_price) OR isnan(min_price) OR isnan(max_price), true)
               AS no_price,
           no_price OR isin || mnemonic || trade_date || bar_time || traded_volume IS NULL AS dropped
    FROM bars
)
GROUP BY trade_date
