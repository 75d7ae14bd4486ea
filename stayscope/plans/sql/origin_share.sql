-- Each origin's share of its hotel's counted reviews.
WITH c AS (SELECT locationId, lower(trim(language, E' \t\n\r')) AS code FROM review_sheet),
k AS (
  SELECT locationId AS hotel_id,
         CASE code WHEN 'vi' THEN 'Vietnam' WHEN 'en' THEN 'English-speaking' WHEN 'ru' THEN 'Russia'
                   WHEN 'ko' THEN 'Korea' WHEN 'ja' THEN 'Japan' WHEN 'zh' THEN 'China'
                   WHEN 'fr' THEN 'France' WHEN 'de' THEN 'Germany' WHEN 'es' THEN 'Spain'
                   WHEN 'it' THEN 'Italy' ELSE 'Other/Unknown' END AS country_label,
         count(*) AS review_count
  FROM c WHERE regexp_full_match(code, '[a-z]{1,4}') GROUP BY 1, 2)
SELECT hotel_id, country_label, review_count,
       review_count / sum(review_count) OVER (PARTITION BY hotel_id) AS share
FROM k
