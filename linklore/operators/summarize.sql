-- Whole-number statistics of all word counts.
SELECT (sum(cnt) // count(*))::BIGINT AS "Mean", sum(cnt)::BIGINT AS "Sum",
       min(cnt) AS "Min", max(cnt) AS "Max"
FROM title_count HAVING count(*) > 0
