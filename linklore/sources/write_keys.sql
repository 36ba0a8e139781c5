-- Every page id as a line.
SELECT page_id::VARCHAR AS line FROM all_pages
