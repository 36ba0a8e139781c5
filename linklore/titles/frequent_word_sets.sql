-- Sets of two or three words held by at least three titles and a two-thousandth of all.
WITH support AS (SELECT greatest(3, count(*) / 2000) AS least FROM title_lines),
common AS (
  SELECT * FROM held_words QUALIFY count(*) OVER (PARTITION BY word) >= (SELECT least FROM support)
), word_sets AS (
  SELECT [a.word, b.word] AS members FROM common a JOIN common b USING (page_id) WHERE a.word < b.word
  UNION ALL
  SELECT [a.word, b.word, c.word]
  FROM common a JOIN common b USING (page_id) JOIN common c USING (page_id)
  WHERE a.word < b.word AND b.word < c.word
)
SELECT array_to_string(members, chr(10)) AS words, len(members) AS set_size, count(*) AS n_titles
FROM word_sets GROUP BY members HAVING count(*) >= (SELECT least FROM support)
