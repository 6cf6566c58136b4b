WITH chosen AS (
    SELECT * FROM day_returns
    WHERE isin IN (SELECT isin FROM sound_bars GROUP BY isin ORDER BY count(*) DESC, isin LIMIT 200)
)
SELECT isin_a, isin_b, count(*) AS shared_days,
       if(min(a) < max(a) AND min(b) < max(b), covar_samp(a, b), 0) AS covariance,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM chosen AS one (isin_a, trade_date, raw_a, a)
JOIN chosen AS other (isin_b, trade_date, raw_b, b) USING (trade_date)
WHERE isin_a < isin_b
GROUP BY isin_a, isin_b HAVING count(*) >= 20
