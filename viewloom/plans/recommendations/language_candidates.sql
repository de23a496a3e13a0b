-- The items in their own language that the broadest publisher's subscribers never viewed.
-- uses: broadest_subscribers, item_points
SELECT u.adventurer_id, p.*
FROM adventurer_metadata u
SEMI JOIN broadest_subscribers s ON s.adventurer_id = u.adventurer_id
JOIN item_points p ON p.language_code = u.primary_language
ANTI JOIN content_views v ON v.adventurer_id = u.adventurer_id AND v.content_id = p.content_id
