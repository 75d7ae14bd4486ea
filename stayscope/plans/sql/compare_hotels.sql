-- Top five dashboard rows per non-NULL city by filled rating, filled sentiment, id, name.
WITH metrics AS (
  SELECT r.locationId AS hotel_id, avg(r.rating) AS ar, avg(s.sentiment_score) AS asent
  FROM review_sheet r LEFT JOIN review_scores s ON s.review_id = r.id
  WHERE r.locationId IS NOT NULL GROUP BY r.locationId),
hm AS (SELECT h.locationId, h.name, h.parentGeo, m.ar, m.asent
       FROM hotel_sheet h LEFT JOIN metrics m ON m.hotel_id = h.locationId),
city AS (SELECT parentGeo, avg(ar) AS cr, avg(asent) AS cs FROM hm GROUP BY parentGeo),
d AS (SELECT hm.parentGeo AS city, hm.locationId AS hotel_id, hm.name AS hotel_name,
             coalesce(hm.ar, c.cr) AS average_rating_filled,
             coalesce(hm.asent, c.cs) AS average_sentiment_filled
      FROM hm JOIN city c ON c.parentGeo = hm.parentGeo),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY average_rating_filled DESC NULLS LAST,
             average_sentiment_filled DESC NULLS LAST, hotel_id ASC NULLS LAST,
             hotel_name ASC NULLS LAST) AS rank FROM d)
SELECT city, CAST(rank AS INTEGER) AS rank, hotel_id, hotel_name, average_rating_filled,
       average_sentiment_filled
FROM r WHERE rank <= 5
