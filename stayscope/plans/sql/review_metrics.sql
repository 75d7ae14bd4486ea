-- Per hotel id (NULL its own group) over all review rows: count, mean rating,
-- mean stored score and share of rows scoring above 0.3.
SELECT r.locationId AS hotel_id,
       count(*) AS review_count,
       avg(r.rating) AS average_rating,
       avg(s.sentiment_score) AS average_sentiment,
       CAST(sum(CASE WHEN s.sentiment_score > 0.3 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS positive_ratio
FROM review_sheet r LEFT JOIN review_scores s ON s.review_id = r.id
GROUP BY r.locationId
