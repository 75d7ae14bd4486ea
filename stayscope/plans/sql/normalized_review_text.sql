-- Lower-cased text with non-word runs as single spaces, and its token count.
WITH n AS (SELECT id, text, trim(regexp_replace(lower(text), '[^\p{L}\p{N}_]+', ' ', 'g')) AS normalized
           FROM review_sheet)
SELECT id AS review_id, text, normalized,
       CAST(CASE WHEN normalized IS NULL OR normalized = '' THEN 0
                 ELSE len(string_split(normalized, ' ')) END AS INTEGER) AS token_count
FROM n
