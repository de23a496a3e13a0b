-- Trending items for cold users, the hybrid for warm, co-viewing and popularity for hot.
-- uses: audience, audience_weights, rec_trending, rec_hybrid, candidate_scores
WITH sizes AS (
    SELECT adventurer_id, count(content_id) AS n
    FROM audience LEFT JOIN audience_weights USING (adventurer_id) GROUP BY adventurer_id
), hot AS (
    SELECT
        adventurer_id, content_id,
        0.8 * coalesce(collab_score / nullif(max(collab_score) OVER (PARTITION BY adventurer_id), 0), 0)
            + 0.2 * popularity / (SELECT max(popularity) FROM audience_weights) AS score
    FROM candidate_scores
    JOIN (SELECT DISTINCT content_id, popularity FROM audience_weights) USING (content_id)
    JOIN sizes USING (adventurer_id)
    WHERE n > 10
)
SELECT
    adventurer_id,
    row_number() OVER (PARTITION BY adventurer_id ORDER BY round(score, 9) DESC, content_id)::INT
        AS rec_rank,
    'hot' AS segment, content_id, score
FROM hot QUALIFY rec_rank <= 2
UNION ALL
SELECT adventurer_id, rec_rank, 'warm', content_id, score
FROM rec_hybrid JOIN sizes USING (adventurer_id) WHERE n BETWEEN 4 AND 10
UNION ALL
SELECT adventurer_id, rec_rank, 'cold', content_id, n_views
FROM rec_trending JOIN sizes USING (adventurer_id) WHERE n <= 3
