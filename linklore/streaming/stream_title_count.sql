-- The count and the earliest crawl time of each word.
SELECT word, count(*) AS cnt, min(crawled_at) AS first_seen
FROM remove_stopwords JOIN title_lines USING (page_id) GROUP BY word
