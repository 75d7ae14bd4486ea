-- Reviews by city, origin and month, with every subtotal.
WITH cities AS (SELECT locationId, min(parentGeo) AS city FROM hotel_sheet WHERE locationId IS NOT NULL GROUP BY locationId),
r AS (
  SELECT c.city, s.userId, s.rating, x.sentiment_score AS score,
         lower(trim(s.language, E' \t\n\r')) AS code, trim(s.createdDate, E' \t\n\r') AS d
  FROM review_sheet s LEFT JOIN cities c USING (locationId) LEFT JOIN review_scores x ON x.review_id = s.id),
v AS (
  SELECT city, userId, rating, score,
         CASE WHEN regexp_full_match(code, '[a-z]{1,4}') THEN CASE code
           WHEN 'vi' THEN 'Vietnam' WHEN 'en' THEN 'English-speaking' WHEN 'ru' THEN 'Russia' WHEN 'ko' THEN 'Korea'
           WHEN 'ja' THEN 'Japan' WHEN 'zh' THEN 'China' WHEN 'fr' THEN 'France' WHEN 'de' THEN 'Germany'
           WHEN 'es' THEN 'Spain' WHEN 'it' THEN 'Italy' ELSE 'Other/Unknown' END END AS country_label,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
               AND (length(d) = 10 OR try_strptime(replace(d, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
              THEN date_trunc('month', try_strptime(substr(d, 1, 10), '%Y-%m-%d'))::DATE END AS month
  FROM r)
SELECT grouping(city) = 0 AS by_city, grouping(country_label) = 0 AS by_origin, grouping(month) = 0 AS by_month,
       city, country_label, month, count(*) AS reviews, count(DISTINCT userId) AS reviewers,
       avg(rating) AS average_rating, avg(score) AS average_sentiment
FROM v GROUP BY CUBE (city, country_label, month)
