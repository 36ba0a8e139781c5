-- The pairs of pages that link to each other.
SELECT a.src AS page_a, a.dst AS page_b, a.link_count AS n_forward, b.link_count AS n_back
FROM link_multiplicity a JOIN link_multiplicity b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
