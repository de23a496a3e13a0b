-- The two closest candidates by genre and by viewers' age, gender and region.
-- uses: viewed_candidates as candidates, watched_views as history, regional_ranking
SELECT * FROM regional_ranking WHERE rec_rank <= 2
