-- The occurrences of each title word.
SELECT word, count(*) AS cnt FROM remove_stopwords GROUP BY word
