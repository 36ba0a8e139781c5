-- The members of any league that nothing links to.
SELECT page_id FROM memberships EXCEPT SELECT dst FROM link_edges
