-- The pages first named and first fetched on each UTC day, and the backlog between the two.
WITH dated AS (
  SELECT ids, make_timestamp(epoch_us(crawled_at))::DATE AS day
  FROM checked_lines JOIN link_lines USING (line_id) WHERE status = 'ok' AND crawled_at IS NOT NULL
), discovered AS (
  SELECT min(day) AS day FROM (SELECT unnest(ids) AS page_id, day FROM dated) GROUP BY page_id
), fetched AS (
  SELECT min(day) AS day FROM dated GROUP BY ids[1]
), daily AS (
  SELECT day, coalesce(d.n, 0) AS n_discovered, coalesce(f.n, 0) AS n_fetched
  FROM (SELECT day, count(*) AS n FROM discovered GROUP BY day) d
  FULL JOIN (SELECT day, count(*) AS n FROM fetched GROUP BY day) f USING (day)
)
SELECT *, (sum(n_discovered - n_fetched) OVER (ORDER BY day))::BIGINT AS n_waiting FROM daily
