SELECT isin, snapshot_time, quote.price AS price, quote.moment AS price_time,
       date_diff('minute', quote.moment, snapshot_time) AS age_minutes
FROM (
    SELECT isin, snapshot_time, max(quote) AS quote
    FROM (
        SELECT isin, greatest(moment, delivered_at) AS known_at,
               max({moment: moment, price: start_price}) AS quote
        FROM sound_bars GROUP BY ALL
    ) JOIN (
        SELECT DISTINCT trade_date::DATE + to_hours(hour) AS snapshot_time
        FROM sound_days, generate_series(9, 18) AS hours (hour)
    ) ON known_at <= snapshot_time
    GROUP BY ALL
)
