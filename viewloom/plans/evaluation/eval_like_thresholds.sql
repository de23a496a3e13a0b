-- Likes and hits per method for five like thresholds.
-- uses: list_slots, audience_views, watched_views
WITH thresholds AS (
    SELECT unnest([30, 40, 50, 60, 70]) AS threshold_pct
), liked AS (
    SELECT threshold_pct, adventurer_id, list(DISTINCT content_id) AS likes
    FROM thresholds, watched_views
    WHERE watch_pct >= threshold_pct / 100 AND content_id IN (SELECT content_id FROM audience_views)
    GROUP BY threshold_pct, adventurer_id
)
SELECT
    method_name, threshold_pct, count(*) // 2 AS n_lists, count(likes) // 2 AS lists_with_likes,
    avg(coalesce(len(likes), 0)) AS avg_likes,
    count(*) FILTER (list_contains(likes, content_id)) AS hits
FROM (SELECT * FROM list_slots, thresholds) LEFT JOIN liked USING (threshold_pct, adventurer_id)
GROUP BY method_name, threshold_pct
