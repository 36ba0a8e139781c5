-- The orphans with their number of lines.
SELECT page_id, count(*) AS n_lines FROM orphan_pages JOIN adjacency USING (page_id) GROUP BY page_id
