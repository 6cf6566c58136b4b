SELECT * EXCLUDE (selection)
FROM archive_reports JOIN (
    SELECT isin, trade_date,
           sum(if(selection = 'all', 1, -1) * bar_count)::BIGINT AS removed_bars,
           sum(if(selection = 'all', 1, -1) * total_volume)::BIGINT AS removed_volume
    FROM archive_days WHERE selection IN ('all', 'latest') GROUP BY ALL
) USING (isin, trade_date)
WHERE selection = 'latest' AND trade_date >= '2022-01-04'
