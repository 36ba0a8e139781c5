-- The ten commonest words of each language, the commonest last.
WITH pieces AS (
  SELECT lang, unnest(regexp_extract_all(text, '[^ \t\n,;.?!\-:@\[\](){}_*/]+')) AS piece
  FROM documents WHERE lang IS NOT NULL
), words AS (
  SELECT lang, lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM pieces
), best AS (
  SELECT lang, word, count(*) AS cnt FROM words
  WHERE word NOT IN ('the', 'of', 'and', 'to', 'in', 'a', 'is', 'that', 'on', 'it', 'de', 'la', 'der')
  GROUP BY lang, word
  QUALIFY row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word DESC) <= 10
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY cnt, word) AS pos, word, cnt FROM best
