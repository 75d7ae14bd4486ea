-- Per month of creation: reviews, rated, mean rating, mean stored score, positive share.
WITH c AS (
  SELECT trim(r.createdDate, E' \t\n\r') AS d, r.rating, s.sentiment_score AS score
  FROM review_sheet r LEFT JOIN review_scores s ON s.review_id = r.id),
v AS (
  SELECT date_trunc('month', try_strptime(substr(d, 1, 10), '%Y-%m-%d'))::DATE AS month, rating, score
  FROM c WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
    AND (length(d) = 10 OR try_strptime(replace(d, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL))
SELECT month, count(*) AS reviews, count(rating) AS rated, avg(rating) AS average_rating,
       avg(score) AS average_sentiment,
       CAST(count(*) FILTER (WHERE score > 0.3) AS DOUBLE) / count(*) AS positive_ratio
FROM v WHERE month IS NOT NULL GROUP BY month
