-- Hotel workbook rows as the typed hotel table with audit columns.
SELECT locationId AS hotel_id, name, parentGeo AS parent_geo, parentGeoId AS parent_geo_id,
       CASE WHEN regexp_full_match(trim(latitude, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(latitude, E' \t\n\r') AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(trim(longitude, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(longitude, E' \t\n\r') AS DOUBLE) END AS longitude,
       CAST(NULL AS DOUBLE) AS average_rating, CAST(NULL AS BIGINT) AS review_count, 'excel' AS source,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS last_updated
FROM hotel_sheet
