-- Every audience user's score for every unseen item, by each kind of similarity.
-- uses: audience_weights, audience_similarities
SELECT
    adventurer_id, item_b AS content_id,
    sum(weight * collab_sim) AS collab_score,
    sum(weight * content_sim) AS content_score,
    sum(weight * text_sim) AS text_score
FROM audience_weights JOIN audience_similarities ON item_a = content_id
GROUP BY adventurer_id, item_b
HAVING NOT bool_or(item_a = item_b)
