-- Review rows with the stored score of their id (update-only merge; no inserts).
SELECT r.id AS review_id, r.locationId AS hotel_id, r.rating, r.language, r.text, s.sentiment_score
FROM review_sheet r LEFT JOIN review_scores s ON s.review_id = r.id
