-- One row per occurrence of a title word that is not a stop word.
SELECT page_id, word FROM title_tokens WHERE NOT is_stop
