-- The pages with exactly and with at least each degree.
SELECT direction, degree, count(*) AS n_pages,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS n_at_least
FROM (
  SELECT 'in' AS direction, in_degree AS degree FROM page_degrees
  UNION ALL SELECT 'out', out_degree FROM page_degrees
) GROUP BY direction, degree
