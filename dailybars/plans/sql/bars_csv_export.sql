SELECT CASE WHEN regexp_full_match(trade_date, '\d{4}-\d\d-\d\d') AND try_cast(trade_date AS DATE) IS NOT NULL
            THEN trade_date ELSE 'undated' END AS folder,
       isin, mnemonic, security_desc, security_type, currency, security_id, trade_date, bar_time,
       start_price, max_price, min_price, end_price, traded_volume, number_of_trades
FROM (
    SELECT security_id, traded_volume, number_of_trades,
           list_filter([COLUMNS('_price$')], lambda price: isfinite(price))[1],
           list_filter([COLUMNS('isin|mnemonic|_desc|_type|currency|_date|_time')], lambda cell: cell NOT IN (
               '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
               '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))[1]
    FROM bars
)
