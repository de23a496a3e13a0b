-- Three hybrid items for each user with a ranked line, or else the three most popular.
-- uses: ranking_lines_parsed, ranked_candidates, audience_weights
WITH asked AS (
    SELECT DISTINCT adventurer_id FROM ranking_lines_parsed
), personal AS (
    SELECT adventurer_id, rec_rank, content_id, score, 'hybrid' AS basis
    FROM ranked_candidates SEMI JOIN asked USING (adventurer_id)
    WHERE method_name = 'hybrid' AND rec_rank <= 3
    QUALIFY count(*) OVER (PARTITION BY adventurer_id) = 3
), popular AS (
    SELECT row_number() OVER (ORDER BY popularity DESC, content_id)::INT AS rec_rank, content_id
    FROM (SELECT DISTINCT content_id, popularity FROM audience_weights)
    QUALIFY rec_rank <= 3
)
SELECT * FROM personal
UNION ALL
SELECT adventurer_id, rec_rank, content_id, NULL, 'popular'
FROM (SELECT * FROM asked ANTI JOIN personal USING (adventurer_id)), popular
