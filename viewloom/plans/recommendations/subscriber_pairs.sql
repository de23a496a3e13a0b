-- Clean views at a publisher that the user ever subscribed to, with one model per publisher.
-- uses: clean_views
SELECT publisher_id AS model, adventurer_id, content_id
FROM clean_views SEMI JOIN subscriptions USING (adventurer_id, publisher_id)
