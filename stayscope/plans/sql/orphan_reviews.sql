-- Review hotel ids absent from the hotel rows.
SELECT locationId AS hotel_id, count(*) AS review_rows, count(rating) AS rated_rows
FROM review_sheet
WHERE locationId IS NOT NULL
  AND locationId NOT IN (SELECT locationId FROM hotel_sheet WHERE locationId IS NOT NULL)
GROUP BY locationId
