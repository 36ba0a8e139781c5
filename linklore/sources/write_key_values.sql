-- Every page's in-degree as a line.
SELECT concat(page_id, chr(9), in_degree) AS line FROM in_degree
