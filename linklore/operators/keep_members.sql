-- The links to members of any league.
SELECT src, dst FROM link_edges WHERE dst IN (SELECT page_id FROM memberships)
