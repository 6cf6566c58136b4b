WITH RECURSIVE closes AS MATERIALIZED (
    SELECT isin, trade_date, close_price, row_number() OVER days AS day_number,
           close_price - lag(close_price) OVER days AS move
    FROM sound_days WINDOW days AS (PARTITION BY isin ORDER BY trade_date)
), smoothed AS (
    SELECT isin, trade_date, day_number, close_price AS fast, close_price AS slow, 0::DOUBLE AS signal,
           NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
    FROM closes WHERE day_number = 1
    UNION ALL
    SELECT closes.isin, closes.trade_date, closes.day_number,
           fast + 2 / 13 * (close_price - fast) AS next_fast, slow + 2 / 27 * (close_price - slow) AS next_slow,
           signal + 0.2 * (next_fast - next_slow - signal),
           coalesce(gain + (greatest(move, 0) - gain) / 14, greatest(move, 0)),
           coalesce(loss + (greatest(-move, 0) - loss) / 14, greatest(-move, 0))
    FROM smoothed JOIN closes ON closes.isin = smoothed.isin AND closes.day_number = smoothed.day_number + 1
)
SELECT isin, trade_date, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal AS macd_signal,
       100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM smoothed
