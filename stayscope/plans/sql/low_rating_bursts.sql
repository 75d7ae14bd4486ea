-- Poor ratings of a hotel with less than seven days from one to the next, from three reviews on.
WITH poor AS (
  SELECT DISTINCT ON (feed_id) * FROM review_feed WHERE NOT deleted AND hotel_id IS NOT NULL AND rating <= 2),
gaps AS (
  SELECT *, coalesce(arrived_at - lag(arrived_at) OVER (PARTITION BY hotel_id ORDER BY arrived_at, feed_id)
                     >= INTERVAL 7 DAY, true) AS starts FROM poor),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY hotel_id ORDER BY arrived_at, feed_id) AS burst FROM gaps)
SELECT hotel_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(DISTINCT review_id) AS reviews
FROM numbered GROUP BY hotel_id, burst HAVING count(DISTINCT review_id) >= 3
