-- The truncated variance of all word counts around their truncated mean.
SELECT (sum((cnt - "Mean")::HUGEINT * (cnt - "Mean")) // count(*))::BIGINT AS "Var"
FROM title_count CROSS JOIN "summarize" HAVING count(*) > 0
