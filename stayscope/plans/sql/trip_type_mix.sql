-- Per hotel and exact trip type: rows and share of the hotel's rows.
SELECT locationId AS hotel_id, tripType AS trip_type, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY locationId) AS share
FROM review_sheet WHERE locationId IS NOT NULL GROUP BY locationId, tripType
