-- Review workbook rows as the typed review table: dates parsed, ingest time stamped.
WITH c AS (SELECT *, trim(createdDate, E' \t\n\r') AS d, trim(stayDate, E' \t\n\r') AS sd FROM review_sheet)
SELECT id AS review_id, locationId AS hotel_id, userId AS user_id, username, language, rating,
       additionalRatings AS additional_ratings,
       CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
             AND (length(d) = 10 OR try_strptime(replace(d, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
            THEN try_strptime(substr(d, 1, 10), '%Y-%m-%d')::DATE END AS created_date,
       helpfulVotes AS helpful_votes, title, text,
       CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}') THEN try_strptime(sd || '-01', '%Y-%m-%d')::DATE
            WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sd, '%Y-%m-%d')::DATE
       END AS stay_date,
       tripType AS trip_type, CAST(NULL AS DOUBLE) AS sentiment_score,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingested_at
FROM c
