-- The ten pages with the most links set in each day-long window; one starts every six hours.
WITH counts AS (
  SELECT to_timestamp((floor(micros / 21600000000) - back) * 21600) AS window_start, dst AS page_id,
         count(*) FILTER (link_count > 0) AS n_set, count(*) FILTER (link_count = 0) AS n_removed
  FROM timely_edits CROSS JOIN range(4) AS steps(back) GROUP BY window_start, page_id
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_set DESC, page_id DESC) AS pos,
       page_id, n_set, n_removed
FROM counts WHERE n_set > 0 QUALIFY pos <= 10
