-- The pairs of pages with five or more targets that share at least four fifths of them.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM distinct_links QUALIFY n >= 5)
SELECT a.src AS page_a, b.src AS page_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b USING (dst)
WHERE a.src < b.src AND 5 * least(a.n, b.n) >= 4 * greatest(a.n, b.n)
GROUP BY a.src, b.src, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
