-- Per city: hotel rows with reviews, with a usable photo and with readable coordinates.
SELECT h.parentGeo AS city, count(*) AS hotel_rows,
       count(*) FILTER (WHERE h.locationId IN (SELECT locationId FROM review_sheet WHERE locationId IS NOT NULL)) AS with_reviews,
       count(*) FILTER (WHERE h.locationId IN (SELECT hotel_id FROM photo_rows WHERE url_regular IS NOT NULL AND hotel_id IS NOT NULL)) AS with_photo,
       count(*) FILTER (WHERE regexp_full_match(trim(h.latitude, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          AND regexp_full_match(trim(h.longitude, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS with_coordinates
FROM hotel_sheet h GROUP BY h.parentGeo
