-- Live winners per hotel and origin of their declared language.
WITH ev AS (SELECT DISTINCT * FROM review_feed),
wid AS (SELECT review_id, arg_max(feed_id, (arrived_at, feed_id)) AS feed_id FROM ev GROUP BY review_id),
win AS (SELECT ev.* FROM ev JOIN wid USING (review_id, feed_id))
SELECT hotel_id,
       CASE code WHEN 'vi' THEN 'Vietnam' WHEN 'en' THEN 'English-speaking' WHEN 'ru' THEN 'Russia'
                 WHEN 'ko' THEN 'Korea' WHEN 'ja' THEN 'Japan' WHEN 'zh' THEN 'China'
                 WHEN 'fr' THEN 'France' WHEN 'de' THEN 'Germany' WHEN 'es' THEN 'Spain'
                 WHEN 'it' THEN 'Italy' ELSE 'Other/Unknown' END AS country_label,
       count(*) AS reviews
FROM (SELECT *, lower(trim(language, E' \t\n\r')) AS code FROM win) w2
WHERE NOT deleted AND regexp_full_match(code, '[a-z]{1,4}') GROUP BY 1, 2
