WITH RECURSIVE spans AS MATERIALIZED (
    SELECT isin, min(trade_date) AS first_date, max(trade_date) AS last_date FROM sound_bars GROUP BY isin
), listings AS MATERIALIZED (
    SELECT DISTINCT isin, security_id FROM sound_bars
), reach AS (
    SELECT isin, isin AS relative FROM spans
    UNION
    SELECT reach.isin, other.isin
    FROM reach JOIN listings AS own ON own.isin = reach.relative
    JOIN listings AS other ON other.security_id = own.security_id
)
SELECT own.isin, first(other.isin ORDER BY other.last_date DESC, other.isin) AS current_isin,
       count(*) AS lineage_size, own.first_date, own.last_date
FROM reach JOIN spans AS own ON own.isin = reach.isin JOIN spans AS other ON other.isin = reach.relative
GROUP BY ALL
