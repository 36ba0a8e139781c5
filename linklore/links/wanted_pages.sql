-- The targets without a title record.
SELECT page_id, in_degree, n_referrers, has_line
FROM page_degrees WHERE in_degree > 0 AND page_id NOT IN (SELECT page_id FROM title_lines)
