-- What becomes of every link line.
SELECT line_id, status, ids[1] AS page_id,
       CASE WHEN status = 'ok' THEN coalesce(array_to_string(ids[2:], ' '), '') END AS links,
       len(ids) - 1 AS n_links
FROM checked_lines
