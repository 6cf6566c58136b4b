WITH days AS (
    SELECT isin, trade_date, mnemonic, security_desc FROM sound_bars WHERE security_desc IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY isin, trade_date ORDER BY (bar_time, mnemonic, security_desc) DESC)
), runs AS (
    SELECT isin, mnemonic, security_desc, min(trade_date) AS valid_from, count(*) AS traded_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY isin ORDER BY trade_date)
                - row_number() OVER (PARTITION BY isin, mnemonic, security_desc ORDER BY trade_date) AS run
        FROM days
    )
    GROUP BY isin, mnemonic, security_desc, run
)
SELECT isin, (row_number() OVER versions)::INT AS version_number, mnemonic, security_desc, valid_from,
       lead(valid_from) OVER versions AS valid_to, traded_days
FROM runs WINDOW versions AS (PARTITION BY isin ORDER BY valid_from)
