SELECT isin, trade_date, total_volume, median(total_volume) OVER recent AS usual_volume,
       total_volume / median(total_volume) OVER recent AS volume_ratio
FROM sound_days
WINDOW recent AS (PARTITION BY isin ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND usual_volume > 0 AND total_volume > 3 * usual_volume
