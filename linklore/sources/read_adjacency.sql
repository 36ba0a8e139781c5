-- The well-formed link lines, with their targets in canonical form.
SELECT page_id, links FROM load_link_dump WHERE status = 'ok'
