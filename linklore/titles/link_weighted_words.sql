-- The in-links of the pages that carry each word.
SELECT word, count(*) AS n_pages, sum(in_degree)::BIGINT AS n_in_links,
       count(*) FILTER (in_degree = 0) AS n_unlinked
FROM held_words JOIN rated_titles USING (page_id) GROUP BY word
