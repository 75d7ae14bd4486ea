-- Stored metrics upserted (NULL-safe on hotel id) with fresh metrics over all reviews.
WITH fresh AS (
  SELECT r.locationId AS hotel_id, count(*) AS review_count, avg(r.rating) AS average_rating,
         avg(s.sentiment_score) AS average_sentiment,
         CAST(count(*) FILTER (WHERE s.sentiment_score > 0.3) AS DOUBLE) / count(*) AS positive_ratio
  FROM review_sheet r LEFT JOIN review_scores s ON s.review_id = r.id GROUP BY r.locationId)
SELECT p.hotel_id,
       CASE WHEN f.review_count IS NOT NULL THEN f.review_count ELSE p.review_count END AS review_count,
       CASE WHEN f.review_count IS NOT NULL THEN f.average_rating ELSE p.average_rating END AS average_rating,
       f.average_sentiment, f.positive_ratio
FROM metrics_prior p LEFT JOIN fresh f ON f.hotel_id IS NOT DISTINCT FROM p.hotel_id
UNION ALL
SELECT f.* FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM metrics_prior p WHERE p.hotel_id IS NOT DISTINCT FROM f.hotel_id)
