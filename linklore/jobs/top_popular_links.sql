-- The ten most linked-to pages, the most popular last.
SELECT row_number() OVER (ORDER BY in_degree, page_id) AS pos, page_id, in_degree
FROM (SELECT * FROM in_degree ORDER BY in_degree DESC, page_id DESC LIMIT 10)
