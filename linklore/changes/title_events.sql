-- Everything that has happened to a title: first the dump, then the edits.
SELECT page_id, line AS title, 'create' AS change_kind, NULL AS changed_at, NULL AS change_id
FROM title_lines
UNION ALL SELECT page_id, title, change_kind, changed_at, change_id FROM usable_title_changes
