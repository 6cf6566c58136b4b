SELECT selection, isin, trade_date,
       round_even(open_price * 100, 0) / 100 AS opening_price_eur,
       round_even(close_price * 100, 0) / 100 AS closing_price_eur,
       round_even(low_price * 100, 0) / 100 AS minimum_price_eur,
       round_even(high_price * 100, 0) / 100 AS maximum_price_eur,
       total_volume AS daily_traded_volume,
       CASE WHEN isfinite(change) THEN round_even(change * 100, 0) / 100 END AS change_prev_closing_pct
FROM (SELECT *, (open_price - previous_open) / previous_open * 100 AS change FROM archive_days)
