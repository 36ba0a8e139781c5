-- The members and the links of each league.
WITH inside AS (
  SELECT a.league_id, count(*) AS n
  FROM link_edges JOIN memberships a ON a.page_id = src
  JOIN memberships b ON b.page_id = dst AND b.league_id = a.league_id
  GROUP BY a.league_id
), rated AS (
  SELECT league_id, page_id, coalesce(d.in_degree, 0) AS links
  FROM memberships LEFT JOIN in_degree d USING (page_id)
)
SELECT league_id, count(page_id) AS n_members, count(*) FILTER (links = 0) AS n_unlinked,
       coalesce(sum(links), 0)::BIGINT AS n_in_links, coalesce(max(n), 0) AS n_inner_links,
       first(page_id ORDER BY links DESC, page_id DESC) FILTER (links > 0) AS top_page_id
FROM (SELECT DISTINCT league_id FROM league_members)
LEFT JOIN rated USING (league_id) LEFT JOIN inside USING (league_id)
GROUP BY league_id
