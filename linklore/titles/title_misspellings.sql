-- For each word of five code points or more, the commonest word one edit away with ten times its count.
WITH spelled AS (
  SELECT word, cnt, regexp_extract_all(word, '(?s).') AS c FROM title_count
)
SELECT w.word, w.cnt, s.word AS suggestion, s.cnt AS suggestion_cnt
FROM spelled w JOIN spelled s ON s.cnt >= 10 * w.cnt AND len(w.c) >= 5 AND abs(len(s.c) - len(w.c)) <= 1
  AND (s.c[1] = w.c[1] OR s.c[-1] = w.c[-1])
WHERE list_bool_or([
  w.c[:i] || w.c[i + 2:] IN (s.c, s.c[:i] || s.c[i + 2:])
  OR w.c = s.c[:i] || s.c[i + 2:]
  OR s.c = w.c[:i] || list_reverse(w.c[i + 1:i + 2]) || w.c[i + 3:]
  FOR i IN range(len(w.c) + 1)])
QUALIFY row_number() OVER (PARTITION BY w.word ORDER BY s.cnt DESC, s.word DESC) = 1
