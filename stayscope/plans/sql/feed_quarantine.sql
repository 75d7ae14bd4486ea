-- Distinct feed events, not deleted, with a missing or unknown hotel or a rating outside 1..5.
WITH ev AS (SELECT DISTINCT * FROM review_feed),
known AS (SELECT DISTINCT locationId FROM hotel_sheet WHERE locationId IS NOT NULL),
f AS (SELECT ev.feed_id, ev.review_id, ev.hotel_id, ev.rating,
             NOT ev.deleted AND ev.hotel_id IS NULL AS missing_hotel,
             NOT ev.deleted AND ev.hotel_id IS NOT NULL AND ev.hotel_id NOT IN (SELECT locationId FROM known) AS unknown_hotel,
             NOT ev.deleted AND coalesce(ev.rating NOT BETWEEN 1 AND 5, false) AS bad_rating
      FROM ev)
SELECT * FROM f WHERE missing_hotel OR unknown_hotel OR bad_rating
