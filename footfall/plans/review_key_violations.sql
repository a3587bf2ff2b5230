-- Review ids delivered more than once, with distinct versions and first position.
SELECT review_id, count(*) AS row_count,
  count(DISTINCT (user_id, business_id, stars, useful, funny, cool, text, date)) AS versions,
  min(file_pos) AS first_file_pos
FROM review_feed
WHERE review_id IS NOT NULL
GROUP BY review_id
HAVING count(*) > 1
