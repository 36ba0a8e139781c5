-- For each orphan, the best host of the rarest word that it shares with any.
WITH hosts AS (
  SELECT word, count(*) AS n_hosts, first(page_id ORDER BY in_degree DESC, page_id DESC) AS host_id
  FROM held_words JOIN rated_titles USING (page_id) WHERE in_degree > 0 GROUP BY word
)
SELECT page_id, word, host_id
FROM orphan_pages JOIN held_words USING (page_id) JOIN hosts USING (word)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY n_hosts, word DESC) = 1
