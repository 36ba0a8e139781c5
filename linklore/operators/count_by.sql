-- The number of lines of each source.
SELECT page_id, count(*) AS cnt FROM adjacency GROUP BY page_id
