-- The pages whose in-degree changed, ranked among all linked-to pages.
SELECT *,
  CASE WHEN old_in_degree > 0
    THEN rank() OVER (PARTITION BY old_in_degree > 0 ORDER BY old_in_degree) - 1 END AS old_rank,
  CASE WHEN new_in_degree > 0
    THEN rank() OVER (PARTITION BY new_in_degree > 0 ORDER BY new_in_degree) - 1 END AS new_rank
FROM in_degree_changes QUALIFY old_in_degree <> new_in_degree
