WITH splits AS (
    SELECT isin, effective_date, new_shares / old_shares AS ratio
    FROM (
        SELECT * FROM corporate_actions
        QUALIFY 1 = row_number() OVER (PARTITION BY action_id ORDER BY announced_at DESC, notice_id DESC)
    )
    WHERE action_type = 'split' AND cancelled IS NOT TRUE AND new_shares > 0 AND old_shares > 0
      AND regexp_full_match(effective_date, '\d{4}-\d\d-\d\d') AND try_cast(effective_date AS DATE) IS NOT NULL
)
SELECT days.isin, trade_date, close_price, coalesce(product(ratio), 1) AS split_factor,
       close_price / split_factor AS adjusted_close
FROM sound_days AS days LEFT JOIN splits ON splits.isin = days.isin AND effective_date > trade_date
GROUP BY days.isin, trade_date, close_price
