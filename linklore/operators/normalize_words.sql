-- Every title token with its trimmed, lower-cased form.
SELECT page_id, token, word FROM title_tokens
