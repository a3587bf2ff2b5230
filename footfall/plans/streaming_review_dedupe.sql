-- Each non-null review id's first delivery in file order.
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, file_pos
FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY file_pos) AS rn
  FROM review_feed WHERE review_id IS NOT NULL
) WHERE rn = 1
