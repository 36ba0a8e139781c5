-- The result lines whose numbers of occurrences differ between two runs, and what the reports make of them.
WITH lines AS (
  SELECT run_name, job, line, coalesce(try_cast(regexp_extract(line, '(?:^|\t)([0-9]{1,18})$', 1) AS BIGINT), 0) AS number
  FROM run_lines WHERE run_name IN ('old', 'new') AND line <> ''
), reports AS (
  SELECT *, CASE job
      WHEN 'top_title_statistics' THEN row_number() OVER (PARTITION BY run_name, job ORDER BY line)
      WHEN 'orphan_pages' THEN row_number() OVER (PARTITION BY run_name, job ORDER BY number, line)
      ELSE row_number() OVER (PARTITION BY run_name, job ORDER BY number DESC, line DESC) END AS pos
  FROM lines QUALIFY pos <= 100
), checksums AS (
  SELECT job,
    md5(coalesce(string_agg(line || chr(10), '' ORDER BY pos) FILTER (run_name = 'old'), '')) AS old_md5,
    md5(coalesce(string_agg(line || chr(10), '' ORDER BY pos) FILTER (run_name = 'new'), '')) AS new_md5
  FROM reports GROUP BY job
), counted AS (
  SELECT job, line, count(*) FILTER (run_name = 'old') AS n_old, count(*) FILTER (run_name = 'new') AS n_new
  FROM lines GROUP BY job, line
)
SELECT c.*, EXISTS (FROM reports r WHERE r.job = c.job AND r.line = c.line) AS in_report, old_md5, new_md5
FROM counted c JOIN checksums USING (job)
WHERE n_old <> n_new
