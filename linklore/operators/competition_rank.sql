-- For each word, the number of rarer words.
SELECT word, cnt, rank() OVER (ORDER BY cnt) - 1 AS rnk FROM title_count
