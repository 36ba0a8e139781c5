-- What each entry of the stop list removes.
SELECT word AS entry, n_listed, count(page_id) AS n_removed, count(DISTINCT page_id) AS n_titles
FROM (SELECT word, count(*) AS n_listed FROM stop_words GROUP BY word)
LEFT JOIN title_tokens USING (word)
GROUP BY word, n_listed
