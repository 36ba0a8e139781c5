-- The sources that became or ceased to be orphans.
SELECT page_id, CASE WHEN new_in_degree = 0 THEN 'orphaned' ELSE 'adopted' END AS status,
       old_in_degree, new_in_degree
FROM in_degree_changes
WHERE (old_in_degree = 0) <> (new_in_degree = 0) AND page_id IN (SELECT page_id FROM adjacency)
