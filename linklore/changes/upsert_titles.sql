-- The titles that remain after the latest edit of each page.
SELECT page_id, title, change_id FROM title_events
QUALIFY change_kind <> 'delete'
  AND row_number() OVER (PARTITION BY page_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
