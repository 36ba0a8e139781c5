-- Each member of each league once.
SELECT DISTINCT league_id, page_id FROM league_members WHERE page_id IS NOT NULL
