-- The distinct lines of the title files.
SELECT DISTINCT line AS item FROM read_lines
