-- The first hundred lines of each job's result in report order, with the checksum of the report.
WITH results AS (
  SELECT 'title_count' AS job, cnt AS value, concat(word, chr(9), cnt) AS line FROM title_count
  UNION ALL SELECT 'top_titles', cnt, concat(word, chr(9), cnt) FROM top_titles
  UNION ALL SELECT 'top_title_statistics', -rank() OVER (ORDER BY stat), concat(stat, chr(9), value)
    FROM top_title_statistics
  UNION ALL SELECT 'orphan_pages', -page_id, page_id::VARCHAR FROM orphan_pages
  UNION ALL SELECT 'top_popular_links', in_degree, concat(page_id, chr(9), in_degree)
    FROM top_popular_links
  UNION ALL SELECT 'popularity_league', league_rank, concat(page_id, chr(9), league_rank)
    FROM popularity_league
), reports AS (
  SELECT job, row_number() OVER (PARTITION BY job ORDER BY value DESC, line DESC) AS pos, line
  FROM results QUALIFY pos <= 100
), jobs AS (
  SELECT unnest(['title_count', 'top_titles', 'top_title_statistics', 'orphan_pages',
                 'top_popular_links', 'popularity_league']) AS job
), checksums AS (
  SELECT job, md5(coalesce(string_agg(line || chr(10), '' ORDER BY pos), '')) AS md5
  FROM jobs LEFT JOIN reports USING (job) GROUP BY job
)
SELECT job, coalesce(pos, 0) AS pos, line, md5 FROM checksums LEFT JOIN reports USING (job)
