-- The in-degree and rank of each linked-to member, with ids matched as text.
SELECT page_id, count(*) AS in_degree, rank() OVER (ORDER BY count(*)) - 1 AS league_rank
FROM (SELECT unnest(regexp_extract_all(line, '[^: ]+')[2:]) AS page_id FROM link_lines)
WHERE page_id IN (SELECT line FROM league_lines) GROUP BY page_id
