-- The size and the defects of each dump file.
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(DISTINCT ids[1]) AS n_sources,
       coalesce(sum(len(ids) - 1), 0)::BIGINT AS n_links,
       coalesce(sum(len(list_filter(ids[2:], lambda id: id = ids[1]))), 0)::BIGINT AS n_self_links,
       coalesce(max(len(ids) - 1), 0) AS max_links,
       count(ids) - count(DISTINCT line) FILTER (status = 'ok') AS n_repeated_lines
FROM checked_lines GROUP BY file_name
