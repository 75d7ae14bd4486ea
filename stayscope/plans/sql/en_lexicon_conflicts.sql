-- Lexicon keys (trimmed, lower-cased) held by two or more rows.
SELECT lower(trim(term, E' \t\n\r')) AS term_key, count(*) AS row_count, min(valence) AS min_valence,
       max(valence) AS max_valence, min(valence) <> max(valence) AS conflicting
FROM en_lexicon GROUP BY 1 HAVING count(*) >= 2
