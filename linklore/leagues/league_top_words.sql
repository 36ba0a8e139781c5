-- The three commonest title words of each league.
SELECT league_id, row_number() OVER (PARTITION BY league_id ORDER BY count(*) DESC, word DESC) AS pos,
       word, count(*) AS cnt
FROM memberships JOIN remove_stopwords USING (page_id) GROUP BY league_id, word QUALIFY pos <= 3
