-- Every ordered pair of the audience's items with its cosine by weights and by features.
-- uses: audience_weights, audience_item_features
WITH vectors (space, content_id, axis, x) AS (
    SELECT 'collab', content_id, adventurer_id, weight FROM audience_weights
    UNION ALL
    SELECT 'content', content_id, feature_name, feature_value FROM audience_item_features
    WHERE NOT is_term
    UNION ALL
    SELECT 'text', content_id, is_term::VARCHAR || feature_name, feature_value
    FROM audience_item_features
), units AS (
    SELECT *, x / sqrt(sum(x * x) OVER (PARTITION BY space, content_id)) AS u FROM vectors WHERE x <> 0
), cosines AS (
    SELECT space, a.content_id AS item_a, b.content_id AS item_b, sum(a.u * b.u) AS cosine
    FROM units a JOIN units b USING (space, axis)
    GROUP BY 1, 2, 3
), items AS (
    SELECT DISTINCT content_id FROM audience_weights
)
SELECT
    item_a, item_b,
    coalesce(sum(cosine) FILTER (space = 'collab'), 0) AS collab_sim,
    coalesce(sum(cosine) FILTER (space = 'content'), 0) AS content_sim,
    coalesce(sum(cosine) FILTER (space = 'text'), 0) AS text_sim
FROM (SELECT a.content_id AS item_a, b.content_id AS item_b FROM items a, items b)
LEFT JOIN cosines USING (item_a, item_b)
GROUP BY item_a, item_b
