-- One row per link.
SELECT line_id, generate_subscripts(links, 1) AS pos, page_id AS src, unnest(links) AS dst
FROM adjacency
