-- Review rows after applying the newest feed event per review id (deletes remove, new ids insert).
WITH ev AS (SELECT DISTINCT * FROM review_feed),
w AS (SELECT review_id, arg_max(feed_id, (arrived_at, feed_id)) AS feed_id FROM ev GROUP BY review_id),
win AS (SELECT ev.* FROM ev JOIN w USING (review_id, feed_id))
SELECT r.id AS review_id, r.locationId AS hotel_id, r.userId AS user_id, r.rating, r.language, r.text,
       r.createdDate AS created_date_raw, CAST(NULL AS BIGINT) AS applied_feed_id
FROM review_sheet r WHERE r.id IS NULL OR r.id NOT IN (SELECT review_id FROM win)
UNION ALL
SELECT r.id, win.hotel_id, r.userId, win.rating, win.language, win.text, r.createdDate, win.feed_id
FROM review_sheet r JOIN win ON win.review_id = r.id WHERE NOT win.deleted
UNION ALL
SELECT win.review_id, win.hotel_id, NULL, win.rating, win.language, win.text, NULL, win.feed_id
FROM win WHERE NOT win.deleted AND win.review_id NOT IN (SELECT id FROM review_sheet WHERE id IS NOT NULL)
