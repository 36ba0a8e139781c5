-- The three most linked-to referrers of each page.
SELECT dst AS page_id,
       row_number() OVER (PARTITION BY dst ORDER BY d.in_degree DESC, src DESC) AS pos,
       src AS referrer_id, d.in_degree AS referrer_in_degree
FROM distinct_links JOIN in_degree d ON d.page_id = src QUALIFY pos <= 3
