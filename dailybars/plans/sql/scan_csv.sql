SELECT report_key, isin, trade_date, nullif(COLUMNS('_eur$'), 'NaN'::DOUBLE), daily_traded_volume,
       nullif(change_prev_closing_pct, 'NaN'::DOUBLE) AS change_prev_closing_pct
FROM published_reports
