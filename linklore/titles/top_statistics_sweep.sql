-- The statistics of the 5, 10, 15, 20 and 25 highest word counts.
WITH kept AS (
  SELECT top_n, cnt FROM title_count CROSS JOIN range(5, 30, 5) AS sizes(top_n)
  QUALIFY row_number() OVER (PARTITION BY top_n ORDER BY cnt DESC) <= top_n
), means AS (SELECT top_n, sum(cnt) // count(*) AS mean FROM kept GROUP BY top_n)
SELECT top_n, count(*) AS n_words, mean::BIGINT AS cnt_mean, sum(cnt)::BIGINT AS cnt_sum,
       min(cnt) AS cnt_min, max(cnt) AS cnt_max,
       (sum((cnt - mean) * (cnt - mean)) // count(*))::BIGINT AS cnt_var
FROM kept JOIN means USING (top_n) GROUP BY top_n, mean
