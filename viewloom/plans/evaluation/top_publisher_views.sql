-- The audience's view rows at its own publisher.
-- uses: audience
SELECT * FROM content_views SEMI JOIN audience USING (adventurer_id, publisher_id)
