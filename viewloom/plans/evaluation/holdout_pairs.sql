-- The distinct users and items on each side of the split by item order at the top publisher.
-- uses: top_publisher_views as content_views, split_per_user
SELECT DISTINCT adventurer_id, content_id, item_side
FROM content_views JOIN split_per_user USING (view_id, adventurer_id)
