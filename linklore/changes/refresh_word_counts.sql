-- The word counts of the dump beside a full recount of the final titles.
WITH pieces AS (
  SELECT unnest(regexp_extract_all(title, (SELECT pattern FROM token_pattern))) AS piece
  FROM upsert_titles
), recount AS (
  SELECT lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word, count(*) AS n
  FROM pieces GROUP BY word
)
SELECT word, coalesce(cnt, 0) AS old_cnt, coalesce(n, 0) AS new_cnt
FROM title_count FULL JOIN recount USING (word) WHERE word NOT IN (SELECT word FROM stop_words)
