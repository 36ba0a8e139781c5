-- The first hundred in-degree lines, by value and then by line, both descending.
SELECT row_number() OVER (ORDER BY in_degree DESC, line DESC) AS pos, line
FROM (SELECT in_degree, concat(page_id, chr(9), in_degree) AS line FROM in_degree)
QUALIFY pos <= 100
