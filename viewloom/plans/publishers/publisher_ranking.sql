-- Publishers ranked by distinct subscribers and by distinct viewed items.
SELECT
    *,
    row_number() OVER (ORDER BY n_subscribers DESC, publisher_id) AS subscriber_rank,
    row_number() OVER (ORDER BY n_items DESC, publisher_id) AS item_rank
FROM (
    SELECT publisher_id, count(DISTINCT subscriber) AS n_subscribers, count(DISTINCT item) AS n_items
    FROM (
        SELECT publisher_id, adventurer_id AS subscriber, NULL AS item FROM subscriptions
        UNION ALL SELECT publisher_id, NULL, content_id FROM content_views
    )
    GROUP BY publisher_id
)
