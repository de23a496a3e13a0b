-- Each viewer's ten best unseen neighbours of their engaged items, and the item that is closest to each.
-- uses: engaged_pairs, item_neighbors
WITH scored AS (
    SELECT
        adventurer_id, neighbor_id, sum(similarity) AS score, count(*) AS n_votes,
        first(content_id ORDER BY round(similarity, 9) DESC, content_id) AS because_id
    FROM engaged_pairs JOIN item_neighbors USING (content_id)
    GROUP BY adventurer_id, neighbor_id
)
SELECT
    s.adventurer_id,
    row_number() OVER (PARTITION BY s.adventurer_id ORDER BY round(score, 9) DESC, neighbor_id)::INT
        AS rec_rank,
    neighbor_id AS content_id, score, n_votes, because_id
FROM scored s ANTI JOIN engaged_pairs p ON p.adventurer_id = s.adventurer_id AND p.content_id = neighbor_id
QUALIFY rec_rank <= 10
