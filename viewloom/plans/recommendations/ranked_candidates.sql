-- Every audience user's unseen items ranked by each of the four blends.
-- uses: candidate_scores
SELECT
    method_name, adventurer_id,
    row_number() OVER (
        PARTITION BY method_name, adventurer_id ORDER BY round(score, 9) DESC, content_id
    )::INT AS rec_rank,
    content_id, score
FROM (
    SELECT *, collab * collab_score + content * content_score + with_text * text_score AS score
    FROM candidate_scores, (VALUES
        ('collaborative', 1, 0, 0), ('content', 0, 1, 0),
        ('hybrid', 0.6, 0.4, 0), ('hybrid_text', 0.6, 0, 0.4)
    ) AS blends (method_name, collab, content, with_text)
)
