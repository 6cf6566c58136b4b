WITH offers AS (
    SELECT * EXCLUDE (selection, change_prev_closing_pct), 'archive' AS origin
    FROM archive_reports WHERE selection = 'all'
    UNION ALL
    SELECT isin, trade_date,
           round_even(first(start_price ORDER BY bar_time, start_price) * 100, 0) / 100,
           round_even(last(start_price ORDER BY bar_time, start_price) * 100, 0) / 100,
           round_even(min(min_price) * 100, 0) / 100, round_even(max(max_price) * 100, 0) / 100,
           sum(traded_volume)::BIGINT, 'feed'
    FROM complete_feed_bars WHERE file_date IS NOT NULL GROUP BY isin, trade_date
    UNION ALL
    SELECT isin, trade_date, arg_max(COLUMNS('_eur$|_volume$'), report_key), 'published'
    FROM published_reports GROUP BY isin, trade_date
), history AS (
    SELECT *, lag(opening_price_eur) OVER (PARTITION BY isin ORDER BY trade_date) AS previous
    FROM (SELECT * FROM offers QUALIFY origin = min(origin) OVER (PARTITION BY isin, trade_date))
)
SELECT * EXCLUDE (origin, previous, change),
       CASE WHEN isfinite(change) THEN round_even(change * 100, 0) / 100 END AS change_prev_closing_pct, origin
FROM (SELECT *, (opening_price_eur - previous) / previous * 100 AS change FROM history)
