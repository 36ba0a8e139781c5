-- The titled pages without in-links.
SELECT page_id, title, page_id IN (SELECT page_id FROM adjacency) AS has_line
FROM rated_titles WHERE in_degree = 0
