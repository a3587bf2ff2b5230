-- Review rows whose date text is not a valid yyyy-MM-dd HH:mm:ss timestamp.
SELECT file_pos, review_id, date
FROM review_feed
WHERE date IS NOT NULL AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL
