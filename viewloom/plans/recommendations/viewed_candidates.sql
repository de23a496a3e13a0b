-- The candidates in a user's language that somebody has viewed.
-- uses: language_candidates
SELECT adventurer_id, content_id FROM language_candidates WHERE n_views > 0
