-- 0 for each line's source and 1 for each target.
SELECT page_id, 0::BIGINT AS weight FROM adjacency UNION ALL SELECT dst, 1 FROM link_edges
