-- The three most liked distinct photos of each listed hotel, credited as last fetched.
WITH credits AS (
  SELECT DISTINCT ON (hotel_id, url_regular) hotel_id, url_regular, photographer_name, photographer_username
  FROM photo_rows WHERE photographer_username IS NOT NULL
  ORDER BY hotel_id, url_regular, fetched_at DESC, photographer_username, photographer_name NULLS LAST),
best AS (
  SELECT hotel_id, url_regular, max(coalesce(likes, 0)) AS likes FROM photo_rows
  WHERE url_regular IS NOT NULL AND hotel_id IN (SELECT locationId FROM hotel_sheet WHERE locationId IS NOT NULL)
  GROUP BY hotel_id, url_regular)
SELECT hotel_id, row_number() OVER (PARTITION BY hotel_id ORDER BY likes DESC, url_regular) AS rank,
       url_regular AS photo_url, likes, photographer_name, photographer_username
FROM best LEFT JOIN credits USING (hotel_id, url_regular) QUALIFY rank <= 3
