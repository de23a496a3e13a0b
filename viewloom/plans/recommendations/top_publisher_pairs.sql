-- The audience's clean views at its own publisher.
-- uses: audience, clean_views
SELECT publisher_id AS model, adventurer_id, content_id
FROM clean_views JOIN audience USING (adventurer_id, publisher_id)
