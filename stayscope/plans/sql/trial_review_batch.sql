-- Scorable rows whose id is among the 500 smallest distinct ids of scorable rows.
WITH s AS (SELECT * FROM review_sheet WHERE text IS NOT NULL),
ids AS (SELECT DISTINCT id FROM s WHERE id IS NOT NULL ORDER BY id LIMIT 500),
c AS (SELECT *, trim(createdDate, E' \t\n\r') AS d FROM s WHERE id IN (SELECT id FROM ids))
SELECT id AS review_id, locationId AS hotel_id, language, text, rating,
       CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
             AND (length(d) = 10 OR try_strptime(replace(d, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
            THEN try_strptime(substr(d, 1, 10), '%Y-%m-%d')::DATE END AS created_date
FROM c
