-- Two unseen items per user by item features.
-- uses: ranked_candidates
SELECT * EXCLUDE (method_name) FROM ranked_candidates
WHERE method_name = 'content' AND rec_rank <= 2
