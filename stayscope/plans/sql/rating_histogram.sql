-- Per hotel: rows per star value, unrated, other values and all rows.
SELECT locationId AS hotel_id,
       count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
       count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
       count(*) FILTER (WHERE rating = 5) AS stars_5, count(*) FILTER (WHERE rating IS NULL) AS unrated,
       count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS other, count(*) AS reviews
FROM review_sheet WHERE locationId IS NOT NULL GROUP BY locationId
