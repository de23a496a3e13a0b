-- Collaborative, content and blended similarity of every pair of the audience's items.
-- uses: audience_similarities
SELECT item_a, item_b, collab_sim, content_sim, 0.6 * collab_sim + 0.4 * content_sim AS hybrid_sim
FROM audience_similarities
WHERE item_a < item_b
