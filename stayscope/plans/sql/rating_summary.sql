-- Reviews with an id and the mean rating rounded half to even on mean x 100.
SELECT locationId AS hotel_id,
       count(id) AS review_count,
       round_even(avg(rating) * 100, 0) / 100 AS average_rating
FROM review_sheet
WHERE locationId IS NOT NULL
GROUP BY locationId
