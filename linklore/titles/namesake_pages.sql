-- Pages whose titles agree apart from case and a closing qualifier.
SELECT page_id, base_title, in_degree, count(*) OVER (PARTITION BY base_title) AS n_namesakes,
       first(page_id) OVER (PARTITION BY base_title ORDER BY in_degree DESC, page_id DESC) AS primary_id
FROM (SELECT *, lower(regexp_replace(trimmed, '_\([^()]*\)$', '')) AS base_title FROM rated_titles)
WHERE base_title <> '' QUALIFY n_namesakes > 1
