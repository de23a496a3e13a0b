-- The three most popular items outside each audience user's history.
-- uses: audience, audience_weights
SELECT
    adventurer_id,
    row_number() OVER (PARTITION BY adventurer_id ORDER BY popularity DESC, content_id)::INT
        AS rec_rank,
    content_id, popularity
FROM (SELECT * FROM audience, (SELECT DISTINCT content_id, popularity FROM audience_weights))
ANTI JOIN audience_weights USING (adventurer_id, content_id)
QUALIFY rec_rank <= 3
