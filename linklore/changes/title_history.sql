-- Every version of every title.
WITH closed AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY page_id ORDER BY changed_at NULLS FIRST, change_id)
    AS valid_to
  FROM title_events
)
SELECT page_id,
       row_number() OVER (PARTITION BY page_id ORDER BY changed_at NULLS FIRST, change_id) AS version_no,
       title, changed_at AS valid_from, valid_to
FROM closed WHERE change_kind <> 'delete'
