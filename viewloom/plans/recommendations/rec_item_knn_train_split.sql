-- Two unseen items per user by item neighbours, from train views alone.
-- uses: train_pairs as pairs, neighbour_scores
SELECT
    adventurer_id,
    row_number() OVER (PARTITION BY adventurer_id ORDER BY round(score, 9) DESC, content_id)::INT
        AS rec_rank,
    content_id, score
FROM neighbour_scores
QUALIFY rec_rank <= 2
