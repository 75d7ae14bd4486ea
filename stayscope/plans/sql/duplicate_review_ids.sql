-- Review ids on two or more rows: versions, conflicts and distinct hotels.
WITH g AS (SELECT id, count(*) AS row_count, count(DISTINCT locationId) AS hotels FROM review_sheet
           WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2),
v AS (SELECT id, count(*) AS versions
      FROM (SELECT DISTINCT * FROM review_sheet WHERE id IN (SELECT id FROM g)) GROUP BY id)
SELECT g.id AS review_id, g.row_count, v.versions, v.versions > 1 AS conflicting, g.hotels
FROM g JOIN v USING (id)
