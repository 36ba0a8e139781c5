-- The links in and out of every page.
WITH inward AS (
  SELECT dst AS page_id, count(*) AS n, count(DISTINCT src) AS others FROM link_edges GROUP BY dst
), outward AS (
  SELECT src AS page_id, count(*) AS n, count(DISTINCT dst) AS others FROM link_edges GROUP BY src
)
SELECT page_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
       coalesce(i.others, 0) AS n_referrers, coalesce(o.others, 0) AS n_targets,
       page_id IN (SELECT page_id FROM adjacency) AS has_line
FROM all_pages LEFT JOIN inward i USING (page_id) LEFT JOIN outward o USING (page_id)
