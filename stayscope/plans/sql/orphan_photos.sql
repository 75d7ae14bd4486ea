-- Photo hotel ids absent from the hotel rows.
SELECT hotel_id, count(*) AS photo_rows, count(DISTINCT photo_id) AS photos
FROM photo_rows
WHERE hotel_id NOT IN (SELECT locationId FROM hotel_sheet WHERE locationId IS NOT NULL)
GROUP BY hotel_id
