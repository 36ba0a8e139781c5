-- Every number of links that a pair of pages has had: first in the dump, then by edits.
SELECT src, dst, link_count, NULL AS changed_at, NULL AS change_id FROM link_multiplicity
UNION ALL SELECT src, dst, link_count, changed_at, change_id FROM usable_link_changes
