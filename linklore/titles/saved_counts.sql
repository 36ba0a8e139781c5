-- The valid lines of the saved count files.
SELECT file_name, split_part(line, chr(9), 1) AS word,
       TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
FROM count_lines WHERE regexp_full_match(line, '[^\t]*\t[0-9]{1,12}')
