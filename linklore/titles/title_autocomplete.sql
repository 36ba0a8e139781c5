-- The five most linked-to pages for each start of a title.
SELECT left(lower(trimmed), typed) AS prefix,
       row_number() OVER (PARTITION BY prefix ORDER BY in_degree DESC, page_id DESC) AS pos,
       page_id, title, in_degree
FROM rated_titles JOIN range(1, 6) AS lengths(typed) ON typed <= length(lower(trimmed))
QUALIFY pos <= 5
