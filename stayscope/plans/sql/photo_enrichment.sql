-- Photo rows of each hotel row's first hitting candidate, up to three results.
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
won AS (SELECT c.rn, min(c.tier) AS tier FROM c JOIN hits USING (query) GROUP BY c.rn),
w AS (SELECT h.rn, h.locationId, h.name, h.parentGeo, c.query, hits.res
      FROM h JOIN won USING (rn) JOIN c ON c.rn = won.rn AND c.tier = won.tier JOIN hits ON hits.query = c.query),
e AS (SELECT w.*, w.res -> (CAST(i AS INTEGER)) AS r, i + 1 AS result_rank
      FROM w, range(0, 3) t(i) WHERE i < json_array_length(w.res))
SELECT r ->> 'id' AS photo_id, locationId AS hotel_id, query AS query_used, CAST(result_rank AS BIGINT) AS result_rank,
       r -> 'urls' ->> 'regular' AS url_regular, r -> 'urls' ->> 'thumb' AS url_thumb,
       r -> 'user' ->> 'name' AS photographer_name, r -> 'user' ->> 'username' AS photographer_username,
       r -> 'links' ->> 'html' AS photo_page, r ->> 'color' AS color,
       coalesce(CAST(r ->> 'likes' AS BIGINT), 0) AS likes,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS fetched_at,
       query <> trim(name || ' ' || coalesce(parentGeo, ''), E' \t\n\r') AND query <> trim(name, E' \t\n\r') AS is_fallback
FROM e
