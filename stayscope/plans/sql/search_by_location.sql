-- Hotel rows whose city contains 'hải' ignoring case, with their review row counts.
SELECT h.locationId AS hotel_id, h.name AS hotel_name, h.parentGeo AS city,
       (SELECT count(*) FROM review_sheet r WHERE r.locationId = h.locationId) AS review_count
FROM hotel_sheet h
WHERE contains(lower(h.parentGeo), lower('hải'))
