-- The league entries that are page ids, as distinct numbers.
SELECT DISTINCT TRY_CAST(line AS BIGINT) AS page_id
FROM league_lines WHERE regexp_full_match(line, '[0-9]{1,18}')
