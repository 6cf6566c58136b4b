WITH sunday AS (
    SELECT * REPLACE (NULL::DOUBLE AS change_prev_closing_pct) FROM full_report WHERE trade_date = '2022-01-09'
)
SELECT * FROM sunday
UNION ALL SELECT * FROM full_report WHERE NOT EXISTS (SELECT 1 FROM sunday)
