-- For each rating, the item's neighbours that the user has not rated.
-- uses: first_ratings, rating_item_neighbors
SELECT
    r.adventurer_id, r.content_id AS source_id,
    row_number() OVER (PARTITION BY r.adventurer_id, r.content_id ORDER BY neighbor_rank)::INT
        AS rec_rank,
    neighbor_id AS content_id, similarity
FROM first_ratings r
JOIN rating_item_neighbors n ON n.content_id = r.content_id
ANTI JOIN first_ratings own ON own.adventurer_id = r.adventurer_id AND own.content_id = neighbor_id
