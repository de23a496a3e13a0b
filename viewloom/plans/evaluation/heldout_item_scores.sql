-- Held-out and unviewed items, scored by mean similarity to the neighbours viewed in training.
-- uses: holdout_pairs, train_pairs as pairs, coviewed_pairs
WITH items AS (
    SELECT DISTINCT content_id FROM pairs
), neighbours AS (
    SELECT
        content_id, neighbor_id, if(content_id = neighbor_id, 1, coalesce(similarity, 0)) AS closeness
    FROM (SELECT a.content_id, b.content_id AS neighbor_id FROM items a, items b)
    LEFT JOIN coviewed_pairs USING (content_id, neighbor_id)
    QUALIFY row_number() OVER (
        PARTITION BY content_id
        ORDER BY content_id <> neighbor_id, round(closeness, 9) DESC, neighbor_id
    ) <= 10
), scores AS (
    SELECT adventurer_id, n.content_id, avg(closeness) AS score
    FROM neighbours n JOIN pairs p ON p.content_id = n.neighbor_id
    GROUP BY adventurer_id, n.content_id
), held_out AS (
    SELECT adventurer_id, content_id FROM holdout_pairs WHERE item_side = 'test'
), cases AS (
    SELECT *, 1 AS label FROM held_out
    UNION ALL
    SELECT *, 0 FROM (SELECT * FROM (SELECT DISTINCT adventurer_id FROM held_out), items)
    ANTI JOIN holdout_pairs USING (adventurer_id, content_id)
)
SELECT adventurer_id, content_id, label, coalesce(score, 0) AS score
FROM cases LEFT JOIN scores USING (adventurer_id, content_id)
