-- How far each event's arrival lies behind the latest one up to it in feed order, per hour.
WITH events AS (SELECT feed_id, min(arrived_at) AS arrived_at FROM review_feed GROUP BY feed_id),
late AS (
  SELECT date_trunc('hour', arrived_at) AS window_start,
         (epoch_us(max(arrived_at) OVER (ORDER BY feed_id)) - epoch_us(arrived_at)) / 1e6 AS seconds
  FROM events)
SELECT window_start, count(*) AS events, count(*) FILTER (WHERE seconds > 0) AS late_events,
       quantile_disc(seconds, 0.99) AS p99_seconds, max(seconds) AS max_seconds
FROM late GROUP BY window_start
