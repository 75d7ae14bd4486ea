-- Live winners per hotel: reviews, rated ones and their mean rating.
WITH ev AS (SELECT DISTINCT * FROM review_feed),
wid AS (SELECT review_id, arg_max(feed_id, (arrived_at, feed_id)) AS feed_id FROM ev GROUP BY review_id),
win AS (SELECT ev.* FROM ev JOIN wid USING (review_id, feed_id))
SELECT hotel_id, count(*) AS live_reviews, count(rating) AS rated, avg(rating) AS average_rating
FROM win WHERE NOT deleted GROUP BY hotel_id
