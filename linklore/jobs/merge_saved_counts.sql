-- The saved counts added up.
SELECT word, sum(cnt)::BIGINT AS cnt, count(DISTINCT file_name) AS n_files
FROM saved_counts GROUP BY word
