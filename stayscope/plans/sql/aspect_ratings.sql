-- Additional ratings that are JSON arrays, item by item: objects with a text type and a number rating.
WITH arrays AS (
  SELECT "locationId" AS hotel_id, unnest(json_extract(additionalRatings, '$[*]')) AS item
  FROM review_sheet
  WHERE "locationId" IS NOT NULL AND json_valid(additionalRatings) AND json_type(additionalRatings) = 'ARRAY')
SELECT hotel_id, item->>'$.type' AS aspect, count(*) AS ratings,
       avg(CAST(item->>'$.rating' AS DOUBLE)) AS average_rating
FROM arrays
WHERE json_type(item, '$.type') = 'VARCHAR' AND json_type(item, '$.rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
GROUP BY ALL
