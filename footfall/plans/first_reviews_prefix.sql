-- The first 600,000 review records in file order.
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, file_pos
FROM review_feed
ORDER BY file_pos
LIMIT 600000
