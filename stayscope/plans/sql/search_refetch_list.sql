-- Queries whose latest response has a non-200 status or an unusable 200 body.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM search_responses) WHERE rn = 1)
SELECT query, status, fetched_at,
       CASE WHEN status <> 200 THEN 'status' ELSE 'body' END AS reason
FROM latest
WHERE status <> 200 OR coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) END, '') <> 'OBJECT'
