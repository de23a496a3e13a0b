-- Each rated item's nine nearest others by the correlation of ratings, with 0 for no rating.
-- uses: first_ratings
WITH raters AS (
    SELECT count(DISTINCT adventurer_id) AS n FROM first_ratings
), items AS (
    SELECT content_id, sum(rating) / n AS mean, sum(rating * rating) / n - mean * mean AS variance
    FROM first_ratings, raters GROUP BY content_id, n
), products AS (
    SELECT a.content_id, b.content_id AS neighbor_id, sum(a.rating * b.rating) / n AS mean_product
    FROM first_ratings a JOIN first_ratings b USING (adventurer_id), raters
    WHERE a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, n
), similarities AS (
    SELECT
        p.content_id, neighbor_id,
        CASE WHEN a.variance > 1e-12 AND b.variance > 1e-12
            THEN (mean_product - a.mean * b.mean) / sqrt(a.variance * b.variance)
        END AS similarity
    FROM products p
    JOIN items a ON a.content_id = p.content_id
    JOIN items b ON b.content_id = p.neighbor_id
)
SELECT
    content_id,
    row_number() OVER (PARTITION BY content_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INT
        AS neighbor_rank,
    neighbor_id, similarity
FROM similarities
WHERE round(similarity, 9) > 0
QUALIFY neighbor_rank <= 9
