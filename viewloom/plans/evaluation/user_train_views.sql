-- The distinct views on the train side of each user's split by time.
-- uses: split_per_user
SELECT DISTINCT * FROM content_views
WHERE view_id IN (SELECT view_id FROM split_per_user WHERE time_side = 'train')
