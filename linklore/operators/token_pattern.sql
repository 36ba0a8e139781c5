-- The regular expression that matches one token.
SELECT '[^\r\n' || coalesce(string_agg(printf('\x{%x}', unicode(c)), ''), '') || ']+' AS pattern
FROM (SELECT unnest(regexp_extract_all(line, '.')) AS c FROM delimiter_lines)
