-- Each setting of a link with each removal of it within an hour.
SELECT s.change_id AS set_id, r.change_id AS removal_id, src, dst,
       s.changed_at AS set_at, r.changed_at AS removed_at
FROM timely_edits s JOIN timely_edits r USING (src, dst)
WHERE s.link_count > 0 AND r.link_count = 0 AND r.micros - s.micros BETWEEN 0 AND 3600000000
  AND (r.micros > s.micros OR r.change_id > s.change_id)
