-- The users and items of all clean views, as one model.
-- uses: clean_views
SELECT 'all' AS model, adventurer_id, content_id FROM clean_views
