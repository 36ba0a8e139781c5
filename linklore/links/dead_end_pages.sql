-- The pages without a link to another page.
SELECT page_id,
       CASE WHEN NOT has_line THEN 'no_line' WHEN out_degree > 0 THEN 'self_only' ELSE 'no_links' END
         AS kind,
       in_degree
FROM page_degrees WHERE page_id NOT IN (SELECT src FROM distinct_links)
