-- The least-squares line of ln(count) on ln(rank).
SELECT count(*) AS n_words, regr_slope(ln(cnt), ln(pos)) AS slope,
       regr_intercept(ln(cnt), ln(pos)) AS intercept, pow(corr(ln(cnt), ln(pos)), 2) AS r_squared
FROM vocabulary_coverage HAVING count(DISTINCT cnt) > 1
