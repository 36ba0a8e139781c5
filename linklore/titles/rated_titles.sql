-- Every title, also trimmed, with its page's in-degree.
SELECT page_id, line AS title, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
       coalesce(d.in_degree, 0) AS in_degree
FROM title_lines LEFT JOIN in_degree d USING (page_id)
