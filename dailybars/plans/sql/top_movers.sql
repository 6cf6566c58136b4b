SELECT trade_date, if(change_prev_closing_pct > 0, 'up', 'down') AS direction,
       (row_number() OVER (
           PARTITION BY trade_date, direction ORDER BY abs(change_prev_closing_pct) DESC, isin))::INT AS place,
       isin, opening_price_eur, daily_traded_volume, change_prev_closing_pct
FROM full_report WHERE change_prev_closing_pct <> 0 QUALIFY place <= 10
