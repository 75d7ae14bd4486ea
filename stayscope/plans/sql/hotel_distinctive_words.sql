-- Words by how much more often a hotel's reviews contain them than all reviews do; the first ten.
WITH texts AS (
  SELECT locationId AS hotel_id,
         list_distinct(string_split(trim(regexp_replace(lower(text), '[^\p{L}\p{N}_]+', ' ', 'g')), ' ')) AS words
  FROM review_sheet WHERE locationId IS NOT NULL AND regexp_matches(text, '[\p{L}\p{N}_]')),
sizes AS (SELECT hotel_id, count(*) AS n FROM texts GROUP BY hotel_id),
used AS (SELECT hotel_id, unnest(words) AS word FROM texts),
counts AS (SELECT hotel_id, word, count(*) AS reviews FROM used GROUP BY hotel_id, word),
everywhere AS (SELECT word, sum(reviews) AS c FROM counts GROUP BY word),
weighted AS (
  SELECT hotel_id, word, reviews,
         round(reviews * ln((reviews / n) / (c / (SELECT sum(n) FROM sizes))), 6) AS weight
  FROM counts JOIN everywhere USING (word) JOIN sizes USING (hotel_id))
SELECT hotel_id, row_number() OVER (PARTITION BY hotel_id ORDER BY weight DESC, word) AS rank, word, reviews, weight
FROM weighted WHERE weight > 0 QUALIFY rank <= 10
