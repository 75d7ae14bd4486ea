-- Review rows up to their first event, and events up to the next one of the same review.
WITH events AS (SELECT DISTINCT ON (feed_id) * FROM review_feed),
ordered AS (SELECT *, lead(arrived_at) OVER (PARTITION BY review_id ORDER BY arrived_at, feed_id) AS valid_to FROM events)
SELECT review_id, hotel_id, rating, language, text, feed_id, arrived_at AS valid_from, valid_to
FROM ordered WHERE NOT deleted
UNION ALL
SELECT s.id, s.locationId, s.rating, s.language, s.text, NULL, NULL,
       (SELECT min(arrived_at) FROM events e WHERE e.review_id = s.id)
FROM review_sheet s
