-- The links that remain after the latest edit of each pair.
SELECT src, dst, link_count, change_id FROM link_settings
QUALIFY link_count > 0
  AND row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
