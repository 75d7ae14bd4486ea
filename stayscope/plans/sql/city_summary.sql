-- Per non-NULL city of the dashboard rows: volume, mean filled rating, label mix, photos.
WITH metrics AS (
  SELECT r.locationId AS hotel_id, count(*) AS n, avg(r.rating) AS ar, avg(s.sentiment_score) AS asent
  FROM review_sheet r LEFT JOIN review_scores s ON s.review_id = r.id
  WHERE r.locationId IS NOT NULL GROUP BY r.locationId),
hm AS (SELECT h.locationId, h.parentGeo, m.n, m.ar, m.asent
       FROM hotel_sheet h LEFT JOIN metrics m ON m.hotel_id = h.locationId),
city AS (SELECT parentGeo, avg(ar) AS cr, avg(asent) AS cs FROM hm GROUP BY parentGeo),
photo AS (SELECT DISTINCT hotel_id FROM photo_rows WHERE url_regular IS NOT NULL),
d AS (SELECT hm.parentGeo AS city, coalesce(hm.n, 0) AS review_count,
             coalesce(hm.ar, c.cr) AS rf, coalesce(hm.asent, c.cs) AS sf,
             p.hotel_id IS NOT NULL AS has_photo
      FROM hm JOIN city c ON c.parentGeo = hm.parentGeo
              LEFT JOIN photo p ON p.hotel_id = hm.locationId)
SELECT city, count(*) AS hotel_rows, sum(review_count) AS reviews, avg(rf) AS mean_rating,
       count(*) FILTER (WHERE sf > 0.3) AS positive_rows,
       count(*) FILTER (WHERE sf < -0.3) AS negative_rows,
       count(*) FILTER (WHERE has_photo) AS with_photo
FROM d GROUP BY city
