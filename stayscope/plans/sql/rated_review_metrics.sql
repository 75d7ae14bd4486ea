-- The four metrics over rated review rows only.
SELECT r.locationId AS hotel_id,
       count(*) AS review_count,
       avg(r.rating) AS average_rating,
       avg(s.sentiment_score) AS average_sentiment,
       CAST(sum(CASE WHEN s.sentiment_score > 0.3 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS positive_ratio
FROM review_sheet r LEFT JOIN review_scores s ON s.review_id = r.id
WHERE r.rating IS NOT NULL
GROUP BY r.locationId
