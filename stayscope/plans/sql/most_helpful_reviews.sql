-- Top three distinct review rows per hotel by helpful votes, id, rating, text, title.
WITH d AS (SELECT DISTINCT * FROM review_sheet WHERE locationId IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY locationId ORDER BY helpfulVotes DESC NULLS LAST,
             id ASC NULLS LAST, rating DESC NULLS LAST, text ASC NULLS LAST, title ASC NULLS LAST) AS rank
      FROM d)
SELECT locationId AS hotel_id, CAST(rank AS INTEGER) AS rank, id AS review_id,
       helpfulVotes AS helpful_votes, rating, title, text
FROM r WHERE rank <= 3
