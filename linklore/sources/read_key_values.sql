-- The saved count lines, split at their first tab.
SELECT split_part(line, chr(9), 1) AS key, regexp_replace(line, '^[^\t]*\t?', '') AS value
FROM (SELECT coalesce(line, '') AS line FROM count_lines)
