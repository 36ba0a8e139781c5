-- The maximal runs of title characters that are neither delimiters nor line ends.
SELECT page_id, token FROM title_tokens
