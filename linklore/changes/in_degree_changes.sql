-- Every page's in-degree before and after the edits.
SELECT page_id, coalesce(d.in_degree, 0) AS old_in_degree, coalesce(n, 0)::BIGINT AS new_in_degree
FROM in_degree d
FULL JOIN (SELECT dst AS page_id, sum(link_count) AS n FROM merge_link_changes GROUP BY dst)
  USING (page_id)
