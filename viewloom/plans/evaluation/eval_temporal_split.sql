-- Pooled precision and recall against the likes in the latest fifth of each user's views.
-- uses: list_slots, audience_views, split_per_user
WITH viewers AS (
    SELECT
        adventurer_id,
        coalesce(list(DISTINCT content_id) FILTER (time_side = 'test' AND watch_pct >= 0.5), []) AS likes
    FROM audience_views JOIN split_per_user USING (view_id, adventurer_id)
    GROUP BY adventurer_id
)
SELECT
    method_name, count(likes) AS n_slots,
    coalesce(sum(len(likes)) FILTER (slot_no = 1), 0)::BIGINT AS n_possible,
    count(*) FILTER (list_contains(likes, content_id)) AS hits,
    coalesce(hits / nullif(n_slots, 0), 0) AS precision_at_2,
    coalesce(hits / nullif(n_possible, 0), 0) AS recall_at_2
FROM list_slots LEFT JOIN viewers USING (adventurer_id)
GROUP BY method_name
