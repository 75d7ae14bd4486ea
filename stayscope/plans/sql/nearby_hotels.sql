-- Every hotel compared with every other one on a sphere of 6371 km; the five nearest.
WITH parsed AS (
  SELECT locationId AS hotel_id,
         CASE WHEN regexp_full_match(trim(latitude, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(latitude, E' \t\n\r') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(longitude, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(longitude, E' \t\n\r') AS DOUBLE) END AS lon
  FROM hotel_sheet WHERE locationId IS NOT NULL),
places AS (
  SELECT DISTINCT ON (hotel_id) hotel_id, radians(lat) AS lat, radians(lon) AS lon
  FROM parsed WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  ORDER BY hotel_id, parsed.lat, parsed.lon),
pairs AS (
  SELECT a.hotel_id, b.hotel_id AS neighbour_id,
         CAST(round(2 * 6371000 * asin(sqrt(least(1.0, pow(sin((a.lat - b.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))))) AS BIGINT) AS distance_m
  FROM places a JOIN places b ON a.hotel_id <> b.hotel_id)
SELECT hotel_id, row_number() OVER (PARTITION BY hotel_id ORDER BY distance_m, neighbour_id) AS rank,
       neighbour_id, distance_m
FROM pairs QUALIFY rank <= 5
