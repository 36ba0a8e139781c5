-- Each link edit once, with the status of its delivery.
SELECT DISTINCT change_id, src, dst, link_count, changed_at, CASE
  WHEN src IS NULL OR dst IS NULL OR changed_at IS NULL OR coalesce(link_count, -1) < 0 THEN 'invalid'
  WHEN received_at < changed_at THEN 'early'
  WHEN epoch_us(received_at) - epoch_us(changed_at) > 86400000000 THEN 'late'
  ELSE 'on_time' END AS status
FROM link_changes
