-- Per rating value: rows, scored rows, mean score and positive/negative shares of scored rows.
SELECT r.rating, count(*) AS reviews, count(s.sentiment_score) AS scored,
       avg(s.sentiment_score) AS average_score,
       CASE WHEN count(s.sentiment_score) > 0 THEN
         CAST(count(*) FILTER (WHERE s.sentiment_score > 0.3) AS DOUBLE) / count(s.sentiment_score) END AS positive_share,
       CASE WHEN count(s.sentiment_score) > 0 THEN
         CAST(count(*) FILTER (WHERE s.sentiment_score < -0.3) AS DOUBLE) / count(s.sentiment_score) END AS negative_share
FROM review_sheet r LEFT JOIN review_scores s ON s.review_id = r.id
GROUP BY r.rating
