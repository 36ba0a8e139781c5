-- The ten pages with the most out-links.
SELECT page_id, out_degree FROM page_degrees ORDER BY out_degree DESC, page_id DESC LIMIT 10
