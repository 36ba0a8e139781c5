-- The ten commonest words, the commonest last.
SELECT row_number() OVER (ORDER BY cnt, word) AS pos, word, cnt
FROM (SELECT * FROM title_count ORDER BY cnt DESC, word DESC LIMIT 10)
