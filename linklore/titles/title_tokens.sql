-- Every token of every title, its word, and whether that is a stop word.
WITH split AS (
  SELECT page_id, regexp_extract_all(line, (SELECT pattern FROM token_pattern)) AS tokens
  FROM title_lines
), placed AS (
  SELECT page_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token FROM split
), normalized AS (
  SELECT *, lower(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM placed
)
SELECT *, word IN (SELECT word FROM stop_words) AS is_stop FROM normalized
