-- Once all files have arrived, the live list is that of the batch job.
SELECT * FROM top_popular_links
