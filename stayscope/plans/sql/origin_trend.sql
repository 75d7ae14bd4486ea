-- Reviews per month of creation and traveller origin.
WITH c AS (
  SELECT trim(createdDate, E' \t\n\r') AS d, lower(trim(language, E' \t\n\r')) AS code FROM review_sheet),
v AS (
  SELECT date_trunc('month', try_strptime(substr(d, 1, 10), '%Y-%m-%d'))::DATE AS month, code
  FROM c WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
    AND (length(d) = 10 OR try_strptime(replace(d, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL))
SELECT month,
       CASE code WHEN 'vi' THEN 'Vietnam' WHEN 'en' THEN 'English-speaking' WHEN 'ru' THEN 'Russia'
                 WHEN 'ko' THEN 'Korea' WHEN 'ja' THEN 'Japan' WHEN 'zh' THEN 'China'
                 WHEN 'fr' THEN 'France' WHEN 'de' THEN 'Germany' WHEN 'es' THEN 'Spain'
                 WHEN 'it' THEN 'Italy' ELSE 'Other/Unknown' END AS country_label,
       count(*) AS reviews
FROM v WHERE month IS NOT NULL AND regexp_full_match(code, '[a-z]{1,4}')
GROUP BY 1, 2
