-- The MD5 of the report's lines, each ending in a line feed.
SELECT md5(coalesce(string_agg(line || chr(10), '' ORDER BY pos), '')) AS md5 FROM ordered_report
