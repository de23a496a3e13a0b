-- The audience's view rows at any publisher.
-- uses: audience, watched_views
SELECT * FROM watched_views WHERE adventurer_id IN (SELECT adventurer_id FROM audience)
