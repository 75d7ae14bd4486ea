-- Per photographer username: a name, distinct photos and hotels, rows.
SELECT photographer_username, max(photographer_name) AS photographer_name,
       count(DISTINCT photo_id) AS photos, count(DISTINCT hotel_id) AS hotels, count(*) AS row_count
FROM photo_rows WHERE photographer_username IS NOT NULL GROUP BY photographer_username
