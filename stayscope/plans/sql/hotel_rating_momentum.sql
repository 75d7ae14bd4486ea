-- Mean rating of the last twelve months and of the twelve before, for each month of a hotel.
WITH c AS (
  SELECT locationId AS hotel_id, rating, trim(createdDate, E' \t\n\r') AS d
  FROM review_sheet WHERE locationId IS NOT NULL AND rating IS NOT NULL),
v AS (
  SELECT hotel_id, rating, date_trunc('month', try_strptime(substr(d, 1, 10), '%Y-%m-%d'))::DATE AS month
  FROM c WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
    AND (length(d) = 10 OR try_strptime(replace(d, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL)),
spans AS (SELECT hotel_id, min(month) AS a, max(month) AS z FROM v WHERE month IS NOT NULL GROUP BY hotel_id),
months AS (SELECT hotel_id, CAST(unnest(generate_series(a, z, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
means AS (
  SELECT m.hotel_id, m.month,
         count(v.rating) FILTER (WHERE v.month > m.month - INTERVAL 12 MONTH) AS ratings,
         avg(v.rating) FILTER (WHERE v.month > m.month - INTERVAL 12 MONTH) AS average_rating,
         avg(v.rating) FILTER (WHERE v.month <= m.month - INTERVAL 12 MONTH) AS previous_rating
  FROM months m LEFT JOIN v ON v.hotel_id = m.hotel_id AND v.month <= m.month
                           AND v.month > m.month - INTERVAL 24 MONTH
  GROUP BY m.hotel_id, m.month)
SELECT *, round(average_rating - previous_rating, 6) AS change FROM means
