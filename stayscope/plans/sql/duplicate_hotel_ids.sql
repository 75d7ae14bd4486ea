-- Hotel ids on two or more rows, distinct versions of those rows and whether they conflict.
WITH g AS (SELECT locationId, count(*) AS row_count FROM hotel_sheet
           WHERE locationId IS NOT NULL GROUP BY locationId HAVING count(*) >= 2),
v AS (SELECT locationId, count(*) AS versions
      FROM (SELECT DISTINCT * FROM hotel_sheet WHERE locationId IN (SELECT locationId FROM g))
      GROUP BY locationId)
SELECT g.locationId AS hotel_id, g.row_count, v.versions, v.versions > 1 AS conflicting
FROM g JOIN v USING (locationId)
