-- Each pair of different pages joined by a link, in both orders.
SELECT src, dst FROM distinct_links UNION SELECT dst, src FROM distinct_links
