-- For each linked-to page, the number of linked-to pages with fewer in-links.
SELECT *, rank() OVER (ORDER BY in_degree) - 1 AS popularity_rank FROM in_degree WHERE in_degree > 0
