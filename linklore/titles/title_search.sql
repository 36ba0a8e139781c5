-- The ten most linked-to titles that hold all words of each new or changed title.
WITH asked AS (
  SELECT DISTINCT change_id, lower(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
  FROM (SELECT change_id, unnest(regexp_extract_all(title, (SELECT pattern FROM token_pattern))) AS token
        FROM title_changes WHERE change_kind IN ('create', 'rename'))
), wanted AS (
  SELECT *, count(*) OVER (PARTITION BY change_id) AS n_words FROM asked ANTI JOIN stop_words USING (word)
), matches AS (
  SELECT change_id, page_id FROM wanted JOIN held_words USING (word)
  GROUP BY change_id, page_id, n_words HAVING count(*) = n_words
)
SELECT change_id, row_number() OVER (PARTITION BY change_id ORDER BY in_degree DESC, page_id DESC) AS pos,
       page_id, in_degree, count(*) OVER (PARTITION BY change_id) AS n_matches
FROM matches JOIN rated_titles USING (page_id)
QUALIFY pos <= 10
