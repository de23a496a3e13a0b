-- The items that each audience user likes, for those who like any.
-- uses: audience_views
SELECT adventurer_id, list(DISTINCT content_id) AS likes
FROM audience_views
WHERE watch_pct >= 0.5
GROUP BY adventurer_id
