-- How often each page links to each other page.
SELECT src, dst, count(*) AS link_count FROM link_edges GROUP BY src, dst
