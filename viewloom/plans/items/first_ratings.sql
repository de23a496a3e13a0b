-- The first rating that each user gave each item.
SELECT adventurer_id, content_id, arg_min(rating, view_id) AS rating
FROM content_views
WHERE rating IS NOT NULL
GROUP BY adventurer_id, content_id
