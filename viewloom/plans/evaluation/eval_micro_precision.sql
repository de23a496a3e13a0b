-- Hits over all slots of the lists whose user likes something.
-- uses: list_slots, audience_likes
SELECT
    method_name, count(likes) // 2 AS n_evaluated,
    count(*) FILTER (list_contains(likes, content_id)) AS hits,
    coalesce(hits / nullif(count(likes), 0), 0) AS precision_at_2
FROM list_slots LEFT JOIN audience_likes USING (adventurer_id)
GROUP BY method_name
