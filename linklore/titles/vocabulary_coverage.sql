-- The words from the commonest, with the occurrences covered so far.
SELECT word, cnt, row_number() OVER so_far AS pos, (sum(cnt) OVER so_far)::BIGINT AS running_cnt,
       sum(cnt) OVER so_far / sum(cnt) OVER () AS coverage
FROM title_count WINDOW so_far AS (ORDER BY cnt DESC, word DESC)
