-- Hotel rows without id or name or with unreadable coordinates, with the reasons.
WITH f AS (
  SELECT locationId, name, latitude, longitude,
         locationId IS NULL OR trim(locationId, E' \t\n\r') = '' AS missing_id,
         name IS NULL OR trim(name, E' \t\n\r') = '' AS missing_name,
         NOT (coalesce(regexp_full_match(trim(latitude, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
              AND coalesce(regexp_full_match(trim(longitude, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS bad_coordinates
  FROM hotel_sheet)
SELECT * FROM f WHERE missing_id OR missing_name OR bad_coordinates
