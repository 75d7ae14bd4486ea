-- Origin counts that also admit regional codes such as en-US and zh-CN.
WITH c AS (SELECT locationId, lower(trim(language, E' \t\n\r')) AS code FROM review_sheet)
SELECT locationId AS hotel_id,
       CASE WHEN code = 'vi' THEN 'Vietnam'
            WHEN code IN ('en', 'en-us', 'en-gb') THEN 'English-speaking'
            WHEN code = 'ru' THEN 'Russia' WHEN code = 'ko' THEN 'Korea' WHEN code = 'ja' THEN 'Japan'
            WHEN code IN ('zh', 'zh-cn', 'zh-tw') THEN 'China'
            WHEN code = 'fr' THEN 'France' WHEN code = 'de' THEN 'Germany' WHEN code = 'es' THEN 'Spain'
            WHEN code = 'it' THEN 'Italy' ELSE 'Other/Unknown' END AS country_label,
       count(*) AS review_count
FROM c WHERE regexp_full_match(code, '[a-z]{1,4}(-[a-z0-9]{1,8})?')
GROUP BY 1, 2
