-- Each link between two different pages once.
SELECT DISTINCT src, dst FROM link_edges WHERE src <> dst
