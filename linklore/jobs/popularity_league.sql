-- The rank of each linked-to member, with ids matched as text.
SELECT page_id, league_rank FROM stream_popularity_league
