-- The ten pages that the most sources link to along with each member.
WITH citations AS MATERIALIZED (
  SELECT src, page_id FROM distinct_links JOIN league_pages ON dst = page_id
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY count(*) DESC, dst DESC) AS pos,
       dst AS related_id, count(*) AS n_shared
FROM citations JOIN distinct_links USING (src)
WHERE dst <> page_id GROUP BY page_id, dst QUALIFY pos <= 10
