-- Every row as an anchor, scored against every other. Ids are taken to be unique.
WITH points AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT
        a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_own,
        coalesce(list_sum(list_transform(a.vector, lambda x, i: x * b.vector[i])), 0)::BIGINT AS score
    FROM points a JOIN points b ON a.vec_id <> b.vec_id
), positives AS (
    FROM scores WHERE is_own
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    p.anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n ON n.anchor_id = p.anchor_id
WHERE NOT n.is_own AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
