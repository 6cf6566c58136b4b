WITH RECURSIVE prices AS MATERIALIZED (
    SELECT isin, moment, max(start_price) AS price FROM timely_bars GROUP BY ALL
), alerts AS (
    SELECT isin, min(moment) AS alert_time, arg_min(price, moment) AS price, NULL::DOUBLE AS reference_price
    FROM prices GROUP BY isin
    UNION ALL
    SELECT isin, min(moment), arg_min(prices.price, moment), alerts.price
    FROM alerts JOIN prices USING (isin)
    WHERE moment > alert_time
      AND (prices.price >= alerts.price * 1.05::DOUBLE OR prices.price <= alerts.price * 0.95::DOUBLE)
    GROUP BY isin, alerts.price
)
SELECT isin, alert_time, if(price > reference_price, 'up', 'down') AS direction, price, reference_price
FROM alerts WHERE reference_price IS NOT NULL
