-- Two unseen items per user by weighted co-viewing.
-- uses: ranked_candidates
SELECT * EXCLUDE (method_name) FROM ranked_candidates
WHERE method_name = 'collaborative' AND rec_rank <= 2
