-- The ten most linked-to pages of each topic.
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY in_degree DESC, page_id DESC) AS pos,
       page_id, title, in_degree
FROM (
  SELECT topic, page_id, line AS title, coalesce(d.in_degree, 0) AS in_degree
  FROM page_topics LEFT JOIN in_degree d USING (page_id) LEFT JOIN title_lines USING (page_id)
  WHERE topic IS NOT NULL
) QUALIFY pos <= 10
