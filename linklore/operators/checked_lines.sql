-- Every link line with its status and, if it is ok, its page ids.
WITH split AS (
  SELECT *, list_transform(
    regexp_extract_all(coalesce(line, ''), '[^: ]+'),
    lambda t: regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS tokens
  FROM link_lines
), judged AS (
  SELECT *, CASE
    WHEN len(tokens) = 0 THEN 'blank'
    WHEN list_bool_and(list_transform(tokens, lambda t: regexp_full_match(t, '[0-9]{1,18}'))) THEN 'ok'
    ELSE 'malformed' END AS status
  FROM split
)
SELECT line_id, file_name, line, status, CASE WHEN status = 'ok' THEN tokens::BIGINT[] END AS ids
FROM judged
