-- Hotel rows with the rating summary merged in by hotel id (update only).
WITH s AS (SELECT locationId AS hotel_id, count(id) AS review_count,
                  round_even(avg(rating) * 100, 0) / 100 AS average_rating
           FROM review_sheet WHERE locationId IS NOT NULL GROUP BY locationId)
SELECT h.locationId AS hotel_id, h.name, h.parentGeo AS parent_geo, h.parentGeoId AS parent_geo_id,
       CASE WHEN regexp_full_match(trim(h.latitude, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(h.latitude, E' \t\n\r') AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(trim(h.longitude, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(h.longitude, E' \t\n\r') AS DOUBLE) END AS longitude,
       s.average_rating, s.review_count, 'excel' AS source,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS last_updated
FROM hotel_sheet h LEFT JOIN s ON s.hotel_id = h.locationId
