-- Distinct photos per hotel with credit, best rank and storage counts.
SELECT hotel_id, photo_id, min(result_rank) AS best_rank, count(*) AS times_stored,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       max(url_regular) AS url_regular, max(photographer_name) AS photographer_name,
       bool_and(is_fallback) AS fallback_only
FROM photo_rows GROUP BY hotel_id, photo_id
