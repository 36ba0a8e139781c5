-- The five statistics of the ten highest word counts.
WITH observed AS (SELECT cnt AS x FROM top_titles),
centre AS (SELECT sum(x) // count(*) AS mean FROM observed)
SELECT unnest(['Mean', 'Sum', 'Min', 'Max', 'Var']) AS stat,
       unnest([mean, sum(x), min(x), max(x), sum((x - mean) * (x - mean)) // count(*)])::BIGINT AS value
FROM observed CROSS JOIN centre GROUP BY mean
