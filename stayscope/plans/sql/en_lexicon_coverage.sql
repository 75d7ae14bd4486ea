-- Per declared language code: rows with non-blank text and those holding an English lexicon word.
WITH words AS (SELECT DISTINCT lower(trim(term, E' \t\n\r')) AS word FROM en_lexicon
               WHERE regexp_full_match(lower(trim(term, E' \t\n\r')), '[\p{L}\p{N}_]+')),
r AS (SELECT lower(trim(language, E' \t\n\r')) AS language_code,
             text IS NOT NULL AND trim(text, E' \t\n\r') <> '' AS has_text,
             string_split(trim(regexp_replace(lower(text), '[^\p{L}\p{N}_]+', ' ', 'g')), ' ') AS tokens
      FROM review_sheet),
h AS (SELECT language_code, has_text,
             has_text AND coalesce(list_has_any(tokens, (SELECT list(word) FROM words)), false) AS hit
      FROM r)
SELECT language_code, count(*) FILTER (WHERE has_text) AS rows_with_text,
       count(*) FILTER (WHERE hit) AS rows_hit,
       CASE WHEN count(*) FILTER (WHERE has_text) > 0
            THEN CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) FILTER (WHERE has_text) END AS hit_share
FROM h GROUP BY language_code
