-- Each word of each title once.
SELECT DISTINCT page_id, word FROM remove_stopwords
