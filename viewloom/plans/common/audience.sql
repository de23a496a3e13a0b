-- Everyone who ever subscribed to the publisher with most distinct subscribers.
SELECT DISTINCT adventurer_id, publisher_id
FROM subscriptions
WHERE publisher_id = (
    SELECT publisher_id FROM subscriptions
    GROUP BY publisher_id ORDER BY count(DISTINCT adventurer_id) DESC, publisher_id LIMIT 1
)
