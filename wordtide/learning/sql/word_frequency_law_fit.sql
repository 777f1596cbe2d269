WITH points AS (
    SELECT lang, ln(cnt) AS y, ln(row_number() OVER (PARTITION BY lang ORDER BY cnt DESC)) AS x
    FROM (SELECT lang, word, count(*) AS cnt FROM tokens GROUP BY ALL)
)
SELECT
    lang, count(*) AS vocabulary, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    regr_r2(y, x) AS r_squared
FROM points
GROUP BY lang
HAVING min(y) < max(y)
