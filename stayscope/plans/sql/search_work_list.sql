-- Distinct candidate queries with the hotels using them, first tier and whether stored.
WITH h AS (SELECT locationId, name, parentGeo FROM hotel_sheet WHERE locationId IS NOT NULL AND name IS NOT NULL),
c AS (SELECT locationId, 1 AS tier, trim(name || ' ' || coalesce(parentGeo, ''), E' \t\n\r') AS query FROM h
      UNION ALL SELECT locationId, 2, trim(name, E' \t\n\r') FROM h
      UNION ALL SELECT locationId, 3, trim(coalesce(parentGeo, '') || ' hotel', E' \t\n\r') FROM h
      UNION ALL SELECT locationId, 4, 'hotel interior' FROM h)
SELECT query, count(DISTINCT locationId) AS hotels, CAST(min(tier) AS INTEGER) AS first_tier,
       query IN (SELECT query FROM search_responses) AS stored
FROM c GROUP BY query
