-- Each title edit with a page, a time and a known kind, once.
SELECT DISTINCT * FROM title_changes
WHERE page_id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('create', 'rename', 'delete')
