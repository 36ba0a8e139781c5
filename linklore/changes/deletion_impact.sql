-- The links to each deleted page, and the pages that only it linked to, at the time of its deletion.
WITH periods AS (
  SELECT src, dst, link_count, coalesce(changed_at, '-infinity') AS since,
    coalesce(lead(changed_at) OVER (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id),
             'infinity') AS until
  FROM link_settings WHERE src <> dst QUALIFY link_count > 0
), deletions AS (
  SELECT change_id, page_id, changed_at AS deleted_at FROM usable_title_changes WHERE change_kind = 'delete'
), broken AS (
  SELECT change_id, sum(link_count) AS n_links, count(*) AS n_sources
  FROM deletions JOIN periods ON dst = page_id AND since <= deleted_at AND deleted_at < until
  GROUP BY change_id
), orphaned AS (
  SELECT change_id, own.dst
  FROM deletions
  JOIN periods own ON own.src = page_id AND own.since <= deleted_at AND deleted_at < own.until
  JOIN periods each ON each.dst = own.dst AND each.since <= deleted_at AND deleted_at < each.until
  GROUP BY change_id, own.dst HAVING count(*) = 1
)
SELECT d.*, coalesce(n_links, 0)::BIGINT AS n_broken, coalesce(n_sources, 0) AS n_referrers,
  (SELECT count(*) FROM orphaned o WHERE o.change_id = d.change_id) AS n_orphaned
FROM deletions d LEFT JOIN broken USING (change_id)
