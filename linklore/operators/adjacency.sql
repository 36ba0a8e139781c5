-- The source and the targets of each well-formed link line.
SELECT line_id, ids[1] AS page_id, ids[2:] AS links FROM checked_lines WHERE status = 'ok'
