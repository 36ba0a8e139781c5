-- The sources that are not targets.
SELECT page_id FROM adjacency EXCEPT SELECT dst FROM link_edges
