-- The rank of each linked-to member in each of its leagues.
SELECT league_id, page_id, in_degree,
       rank() OVER (PARTITION BY league_id ORDER BY in_degree) - 1 AS league_rank
FROM memberships JOIN in_degree USING (page_id) WHERE in_degree > 0
