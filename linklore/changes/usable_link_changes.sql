-- Each complete link edit with a count of zero or more, once.
SELECT DISTINCT * FROM link_changes
WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL AND link_count >= 0
