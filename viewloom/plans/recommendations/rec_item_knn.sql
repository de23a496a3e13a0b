-- Ten unseen items by item neighbours for each user who has that many left.
-- uses: top_publisher_pairs as pairs, neighbour_scores
SELECT
    adventurer_id,
    row_number() OVER (PARTITION BY adventurer_id ORDER BY round(score, 9) DESC, content_id)::INT
        AS rec_rank,
    content_id, score
FROM neighbour_scores
QUALIFY rec_rank <= 10 AND count(*) OVER (PARTITION BY adventurer_id) >= 10
