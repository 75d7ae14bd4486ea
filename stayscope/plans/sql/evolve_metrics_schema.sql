-- Stored metrics with the two sentiment columns added as NULL doubles.
SELECT hotel_id, review_count, average_rating, CAST(NULL AS DOUBLE) AS average_sentiment,
       CAST(NULL AS DOUBLE) AS positive_ratio
FROM metrics_prior
