-- The lines of the title files, where a null title is a blank line.
SELECT coalesce(line, '') AS line FROM title_lines
