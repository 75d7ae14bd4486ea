-- Hotel rows none of whose four candidate queries has a latest response with results.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM search_responses) WHERE rn = 1),
v AS (SELECT query, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS j FROM latest),
hits AS (SELECT query, j -> 'results' AS res FROM v
         WHERE json_type(j) = 'OBJECT' AND json_type(j -> 'results') = 'ARRAY'
           AND json_array_length(j -> 'results') > 0),
h AS (SELECT row_number() OVER () AS rn, locationId, name, parentGeo FROM hotel_sheet
      WHERE locationId IS NOT NULL AND name IS NOT NULL),
c AS (SELECT rn, locationId, name, parentGeo, 1 AS tier,
             trim(name || ' ' || coalesce(parentGeo, ''), E' \t\n\r') AS query FROM h
      UNION ALL SELECT rn, locationId, name, parentGeo, 2, trim(name, E' \t\n\r') FROM h
      UNION ALL SELECT rn, locationId, name, parentGeo, 3,
                       trim(coalesce(parentGeo, '') || ' hotel', E' \t\n\r') FROM h
      UNION ALL SELECT rn, locationId, name, parentGeo, 4, 'hotel interior' FROM h),
won AS (SELECT c.rn, min(c.tier) AS tier FROM c JOIN hits USING (query) GROUP BY c.rn)
SELECT h.locationId AS hotel_id, h.name, h.parentGeo AS city
FROM h LEFT JOIN won USING (rn) WHERE won.rn IS NULL
