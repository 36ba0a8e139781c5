-- The links to every page, zeros included.
SELECT page_id, count(dst) AS in_degree
FROM all_pages LEFT JOIN link_edges ON dst = page_id
GROUP BY page_id
