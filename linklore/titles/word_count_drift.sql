-- Title word counts beside the saved counts.
WITH sides AS (
  SELECT word, coalesce(cnt, 0) AS cnt, coalesce(saved_cnt, 0)::BIGINT AS saved_cnt
  FROM title_count
  FULL JOIN (SELECT word, sum(cnt) AS saved_cnt FROM saved_counts GROUP BY word) USING (word)
)
SELECT *, CASE WHEN cnt > 0 AND saved_cnt > 0
  THEN (cnt / sum(cnt) OVER ()) / (saved_cnt / sum(saved_cnt) OVER ()) END AS share_ratio
FROM sides
