SELECT *, (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM (
    SELECT trade_date, count(*) AS securities,
           count(*) FILTER (close_price > recent[-1]) AS advancers,
           count(*) FILTER (close_price < recent[-1]) AS decliners,
           count(*) FILTER (close_price = recent[-1]) AS unchanged,
           count(*) FILTER (len(recent) = 20 AND close_price > list_max(recent)) AS new_highs,
           count(*) FILTER (len(recent) = 20 AND close_price < list_min(recent)) AS new_lows
    FROM (
        SELECT *, list(close_price) OVER (
            PARTITION BY isin ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS recent
        FROM sound_days
    )
    GROUP BY trade_date
)
