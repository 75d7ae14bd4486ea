-- Stored metrics against a fresh rating summary: new, gone, changed or same.
WITH fresh AS (
  SELECT locationId AS hotel_id, count(id) AS fc, round_even(avg(rating) * 100, 0) / 100 AS fr
  FROM review_sheet WHERE locationId IS NOT NULL GROUP BY locationId),
prior AS (SELECT * FROM metrics_prior WHERE hotel_id IS NOT NULL),
ids AS (SELECT hotel_id FROM fresh UNION SELECT hotel_id FROM prior),
rep AS (SELECT hotel_id, review_count AS pc, average_rating AS pr
        FROM (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY review_count DESC,
                                           average_rating DESC NULLS LAST) AS rn FROM prior)
        WHERE rn = 1),
diff AS (SELECT p.hotel_id, count(*) FILTER (WHERE p.review_count IS DISTINCT FROM f.fc
                                             OR p.average_rating IS DISTINCT FROM f.fr) AS differing
         FROM prior p LEFT JOIN fresh f ON f.hotel_id = p.hotel_id GROUP BY p.hotel_id)
SELECT ids.hotel_id,
       CASE WHEN rep.hotel_id IS NULL THEN 'new' WHEN fresh.hotel_id IS NULL THEN 'gone'
            WHEN diff.differing = 0 THEN 'same' ELSE 'changed' END AS status,
       rep.pc AS prior_count, rep.pr AS prior_rating, fresh.fc AS fresh_count, fresh.fr AS fresh_rating
FROM ids LEFT JOIN rep USING (hotel_id) LEFT JOIN fresh USING (hotel_id) LEFT JOIN diff USING (hotel_id)
