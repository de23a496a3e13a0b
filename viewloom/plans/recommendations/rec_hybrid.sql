-- Two unseen items per user by 60% co-viewing and 40% item features.
-- uses: ranked_candidates
SELECT * EXCLUDE (method_name) FROM ranked_candidates
WHERE method_name = 'hybrid' AND rec_rank <= 2
