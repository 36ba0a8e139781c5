-- The ten greatest distinct (cnt, word) pairs of each file, the greatest last.
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY cnt, word) AS pos, word, cnt
FROM (
  SELECT * FROM (SELECT DISTINCT * FROM saved_counts)
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY cnt DESC, word DESC) <= 10
)
