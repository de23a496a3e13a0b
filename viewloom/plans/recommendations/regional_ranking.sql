-- The items of a table `candidates` ranked by mean distance to their user's nine nearest views in
-- a table `history`: those watched over 20% if there are more than two, else all.
-- uses: item_points
WITH neighbours AS (
    SELECT * FROM history
    QUALIFY watch_pct > 0.2 OR count(*) FILTER (watch_pct > 0.2) OVER (PARTITION BY adventurer_id) <= 2
)
SELECT
    adventurer_id,
    row_number() OVER (PARTITION BY adventurer_id ORDER BY round(distance, 9), content_id)::INT
        AS rec_rank,
    content_id, distance
FROM (
    SELECT o.adventurer_id, o.content_id, list_avg(min(sqrt(
        pow(c.avg_age - h.avg_age, 2) + pow(c.gender_ratio - h.gender_ratio, 2)
        + 2 * (c.genre_id IS DISTINCT FROM h.genre_id)::INT
        + 2 * (c.common_region IS DISTINCT FROM h.common_region)::INT
    ), 9)) AS distance
    FROM candidates o
    JOIN item_points c ON c.content_id = o.content_id
    JOIN neighbours v ON v.adventurer_id = o.adventurer_id
    JOIN item_points h ON h.content_id = v.content_id
    GROUP BY o.adventurer_id, o.content_id
)
