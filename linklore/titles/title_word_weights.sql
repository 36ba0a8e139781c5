-- The TF-IDF weight of each word of each title.
SELECT page_id, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS n_titles,
       cnt * ln((SELECT count(DISTINCT page_id) FROM remove_stopwords) / n_titles) AS weight
FROM remove_stopwords GROUP BY page_id, word
