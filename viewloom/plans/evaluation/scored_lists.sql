-- Each shown list with its own precision, recall and slots outside the audience's items.
-- uses: audience_views, watched_views
WITH liked AS (
    SELECT adventurer_id, list(DISTINCT content_id) AS likes
    FROM watched_views SEMI JOIN audience_views USING (content_id)
    WHERE watch_pct >= 0.5 GROUP BY adventurer_id
), lists AS (
    SELECT *, [item FOR item IN [rec1, rec2] IF item IS NOT NULL] AS items
    FROM rec_lists, (SELECT coalesce(list(DISTINCT content_id), []) AS scope FROM audience_views)
)
SELECT
    method_name, adventurer_id,
    CASE WHEN likes IS NOT NULL AND len(items) > 0 THEN len(list_intersect(items, likes)) END AS hits,
    hits / len(items) AS list_precision,
    hits / len(likes) AS list_recall,
    len([item FOR item IN items IF NOT list_contains(scope, item)]) AS violations
FROM lists LEFT JOIN liked USING (adventurer_id)
