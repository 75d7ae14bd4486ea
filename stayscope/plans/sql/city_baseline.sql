-- Per city of the hotel rows: unweighted means of the rows' hotel metrics.
WITH m AS (
  SELECT r.locationId AS hotel_id, avg(r.rating) AS ar, avg(s.sentiment_score) AS asent,
         CAST(sum(CASE WHEN s.sentiment_score > 0.3 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS pr
  FROM review_sheet r LEFT JOIN review_scores s ON s.review_id = r.id
  WHERE r.locationId IS NOT NULL
  GROUP BY r.locationId)
SELECT h.parentGeo AS city, avg(m.ar) AS city_avg_rating, avg(m.asent) AS city_avg_sentiment,
       avg(m.pr) AS city_avg_positive_ratio, count(*) AS hotel_rows
FROM hotel_sheet h LEFT JOIN m ON m.hotel_id = h.locationId
GROUP BY h.parentGeo
