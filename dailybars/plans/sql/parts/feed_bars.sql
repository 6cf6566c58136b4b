SELECT file_key, line_id, delivered_at,
       CASE WHEN regexp_matches(file_key, '^\d{4}-\d\d-\d\d') AND try_cast(file_key[:10] AS DATE) IS NOT NULL
            THEN file_key[:10] END AS file_date,
       max(content) FILTER (column_name = 'ISIN') AS isin,
       max(content) FILTER (column_name = 'Mnemonic') AS mnemonic,
       max(content) FILTER (column_name = 'SecurityDesc') AS security_desc,
       max(content) FILTER (column_name = 'SecurityType') AS security_type,
       max(content) FILTER (column_name = 'Currency') AS currency,
       max(as_bigint) FILTER (column_name = 'SecurityID') AS security_id,
       max(content) FILTER (column_name = 'Date') AS trade_date,
       max(content) FILTER (column_name = 'Time') AS bar_time,
       max(as_double) FILTER (column_name = 'StartPrice') AS start_price,
       max(as_double) FILTER (column_name = 'MaxPrice') AS max_price,
       max(as_double) FILTER (column_name = 'MinPrice') AS min_price,
       max(as_double) FILTER (column_name = 'EndPrice') AS end_price,
       max(as_bigint) FILTER (column_name = 'TradedVolume') AS traded_volume,
       max(as_bigint) FILTER (column_name = 'NumberOfTrades') AS number_of_trades
FROM (
    SELECT * FROM feed_values
    QUALIFY column_position = min(column_position) OVER (PARTITION BY file_key, column_name)
) JOIN feed_files USING (file_key)
GROUP BY file_key, line_id, delivered_at
HAVING NOT bool_or(content IS NOT NULL AND CASE
    WHEN column_name IN ('StartPrice', 'MaxPrice', 'MinPrice', 'EndPrice') THEN as_double IS NULL
    WHEN column_name IN ('SecurityID', 'TradedVolume', 'NumberOfTrades') THEN as_bigint IS NULL
    ELSE false END)
