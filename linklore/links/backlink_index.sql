-- The sources of each target in blocks of a hundred.
SELECT dst AS page_id, block_no, count(*) AS n_sources,
       concat(dst, ': ', string_agg(src, ' ' ORDER BY src)) AS line
FROM (
  SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 100 AS block_no
  FROM (SELECT DISTINCT src, dst FROM link_edges)
) GROUP BY dst, block_no
