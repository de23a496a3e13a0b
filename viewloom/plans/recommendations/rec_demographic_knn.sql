-- The two candidates with the least mean distance to their two nearest well-watched views.
-- uses: language_candidates, item_points, watched_views
SELECT
    adventurer_id,
    row_number() OVER (PARTITION BY adventurer_id ORDER BY round(distance, 9), content_id)::INT
        AS rec_rank,
    content_id, distance
FROM (
    SELECT c.adventurer_id, c.content_id, list_avg(min(sqrt(
        pow(c.avg_age - h.avg_age, 2) + pow(c.gender_ratio - h.gender_ratio, 2)
        + 2 * (c.genre_id IS DISTINCT FROM h.genre_id)::INT
    ), 2)) AS distance
    FROM language_candidates c
    JOIN watched_views v ON v.adventurer_id = c.adventurer_id AND v.watch_pct > 0.5
    JOIN item_points h ON h.content_id = v.content_id
    GROUP BY c.adventurer_id, c.content_id
)
QUALIFY rec_rank <= 2
