-- The pages of each word in blocks of a hundred.
SELECT word, block_no, count(*) AS n_pages, string_agg(page_id, ' ' ORDER BY page_id) AS page_ids
FROM (
  SELECT *, (row_number() OVER (PARTITION BY word ORDER BY page_id) - 1) // 100 AS block_no
  FROM held_words
) GROUP BY word, block_no
