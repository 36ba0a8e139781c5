-- The league's ranking at the end of each UTC day with an edit.
WITH dated AS (
  SELECT *, coalesce(make_timestamp(epoch_us(changed_at)), '-infinity'::TIMESTAMP) AS set_at
  FROM link_settings
), days AS (
  SELECT DISTINCT set_at::DATE AS day FROM dated WHERE change_id IS NOT NULL
), in_force AS (
  SELECT day, dst AS page_id, last(link_count ORDER BY set_at, change_id) AS link_count
  FROM dated JOIN days ON set_at::DATE <= day
  WHERE dst IN (SELECT page_id FROM league_pages)
  GROUP BY day, src, dst
)
SELECT day, page_id, sum(link_count)::BIGINT AS in_degree,
       rank() OVER (PARTITION BY day ORDER BY sum(link_count)) - 1 AS league_rank
FROM in_force GROUP BY day, page_id HAVING sum(link_count) > 0
