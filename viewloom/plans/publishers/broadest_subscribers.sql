-- The active subscribers of the publisher with most distinct viewed items.
-- uses: subscription_status
SELECT adventurer_id, publisher_id
FROM subscription_status
WHERE is_active AND publisher_id = (
    SELECT publisher_id FROM content_views
    GROUP BY publisher_id ORDER BY count(DISTINCT content_id) DESC, publisher_id LIMIT 1
)
