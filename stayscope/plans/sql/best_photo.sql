-- Per hotel: url with most likes (NULL likes as 0), ties to the smallest url.
SELECT hotel_id,
       (SELECT p2.url_regular FROM photo_rows p2
        WHERE p2.hotel_id = p.hotel_id AND p2.url_regular IS NOT NULL
        ORDER BY coalesce(p2.likes, 0) DESC, p2.url_regular LIMIT 1) AS photo_url
FROM (SELECT DISTINCT hotel_id FROM photo_rows) p
