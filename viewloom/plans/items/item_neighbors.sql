-- Each item's 19 most co-viewed other items.
-- uses: engaged_pairs as pairs, coviewed_pairs
SELECT content_id, neighbor_rank, neighbor_id, common_users, similarity
FROM coviewed_pairs
WHERE neighbor_rank <= 19
