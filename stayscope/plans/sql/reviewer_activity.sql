-- Per user id: rows, distinct hotels and usernames, first and last readable creation date.
WITH c AS (SELECT *, trim(createdDate, E' \t\n\r') AS d FROM review_sheet WHERE userId IS NOT NULL),
v AS (SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
                      AND (length(d) = 10 OR try_strptime(replace(d, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                     THEN try_strptime(substr(d, 1, 10), '%Y-%m-%d')::DATE END AS cd FROM c)
SELECT userId AS user_id, count(*) AS reviews, count(DISTINCT locationId) AS hotels,
       count(DISTINCT username) AS usernames, min(cd) AS first_review, max(cd) AS last_review
FROM v GROUP BY userId
