-- Up to three ranked results per query from its latest response.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM search_responses) WHERE rn = 1),
v AS (SELECT query, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS j FROM latest),
ok AS (SELECT query, j -> 'results' AS res FROM v
       WHERE json_type(j) = 'OBJECT' AND json_type(j -> 'results') = 'ARRAY'),
e AS (SELECT query, res -> (CAST(i AS INTEGER)) AS r, i + 1 AS result_rank
      FROM ok, range(0, 3) t(i) WHERE i < json_array_length(res))
SELECT query, CAST(result_rank AS INTEGER) AS result_rank, r ->> 'id' AS photo_id,
       r -> 'urls' ->> 'regular' AS url_regular, r -> 'user' ->> 'username' AS photographer_username,
       coalesce(CAST(r ->> 'likes' AS BIGINT), 0) AS likes
FROM e
