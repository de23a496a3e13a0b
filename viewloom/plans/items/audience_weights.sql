-- The audience's engaged pairs with their weight, the user's activity and the item's popularity.
-- uses: audience_views
SELECT
    *,
    sum(weight) OVER (PARTITION BY adventurer_id) AS activity,
    count(*) OVER (PARTITION BY content_id) AS popularity
FROM (
    SELECT adventurer_id, content_id, max(watch_pct) AS weight
    FROM audience_views
    WHERE minutes > 0
    GROUP BY adventurer_id, content_id
    HAVING weight >= 0.05 OR max(seconds_viewed) >= 30
)
