-- The in-links of the league's linked-to members.
SELECT * FROM in_degree JOIN league_pages USING (page_id) WHERE in_degree > 0
