-- Distinct events per UTC hour of arrival.
WITH ev AS (SELECT DISTINCT * FROM review_feed)
SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE NOT deleted) AS upserts, count(*) FILTER (WHERE deleted) AS deletes,
       count(DISTINCT review_id) AS reviews
FROM ev GROUP BY 1
