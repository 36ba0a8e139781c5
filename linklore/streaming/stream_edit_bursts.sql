-- Runs of edits to one source without a gap of more than thirty minutes.
WITH gaps AS (
  SELECT *, micros - lag(micros) OVER (PARTITION BY src ORDER BY micros) AS gap FROM timely_edits
), numbered AS (
  SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY src ORDER BY micros) AS burst
  FROM gaps
)
SELECT src, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS n_changes,
       count(*) FILTER (link_count = 0) AS n_removed
FROM numbered GROUP BY src, burst
