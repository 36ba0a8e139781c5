-- Consecutive words that occur together at least five times.
WITH pairs AS (
  SELECT word AS first_word, lead(word) OVER (PARTITION BY page_id ORDER BY pos) AS second_word
  FROM title_tokens WHERE NOT is_stop QUALIFY second_word IS NOT NULL
), shares AS (SELECT word, cnt / sum(cnt) OVER () AS share FROM title_count)
SELECT first_word, second_word, count(*) AS cnt,
       count(*) / (SELECT count(*) FROM pairs) / (a.share * b.share) AS lift
FROM pairs JOIN shares a ON a.word = first_word JOIN shares b ON b.word = second_word
GROUP BY first_word, second_word, a.share, b.share HAVING count(*) >= 5
