SELECT * FROM (
    SELECT later.isin, later.trade_date, later.report_key, earlier.report_key AS previous_report_key,
           concat_ws(',',
               if(later.opening_price_eur <> earlier.opening_price_eur, 'opening_price_eur', NULL),
               if(later.closing_price_eur <> earlier.closing_price_eur, 'closing_price_eur', NULL),
               if(later.minimum_price_eur <> earlier.minimum_price_eur, 'minimum_price_eur', NULL),
               if(later.maximum_price_eur <> earlier.maximum_price_eur, 'maximum_price_eur', NULL),
               if(later.daily_traded_volume <> earlier.daily_traded_volume, 'daily_traded_volume', NULL)
           ) AS changed_columns,
           earlier.closing_price_eur AS old_closing_price, later.closing_price_eur AS new_closing_price,
           later.daily_traded_volume - earlier.daily_traded_volume AS volume_difference
    FROM published_reports AS later ASOF JOIN published_reports AS earlier
    ON later.isin = earlier.isin AND later.trade_date = earlier.trade_date
       AND later.report_key > earlier.report_key
)
WHERE changed_columns <> ''
