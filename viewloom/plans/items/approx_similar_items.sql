-- All pairs of items with a co-viewing cosine of 0.3 or more.
-- uses: engaged_pairs as pairs, coviewed_pairs
SELECT content_id AS item_a, neighbor_id AS item_b, common_users, similarity
FROM coviewed_pairs
WHERE content_id < neighbor_id AND round(similarity, 9) >= 0.3
