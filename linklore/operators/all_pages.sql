-- Every source and every target.
SELECT page_id FROM adjacency UNION SELECT dst FROM link_edges
