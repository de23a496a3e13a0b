-- For a table `pairs` of distinct model, user and item: each user's score for each unseen item of
-- the model, summed over the user's items that have it among their 19 neighbours.
-- uses: coviewed_pairs
WITH linked AS (
    SELECT model, adventurer_id, neighbor_id AS content_id, sum(similarity) AS score
    FROM pairs JOIN coviewed_pairs USING (model, content_id)
    WHERE neighbor_rank <= 19
    GROUP BY model, adventurer_id, neighbor_id
), candidates AS (
    SELECT model, adventurer_id, content_id
    FROM (SELECT DISTINCT model, adventurer_id FROM pairs)
    JOIN (SELECT DISTINCT model, content_id FROM pairs) USING (model)
    EXCEPT SELECT model, adventurer_id, content_id FROM pairs
)
SELECT model, adventurer_id, content_id, coalesce(score, 0) AS score
FROM candidates LEFT JOIN linked USING (model, adventurer_id, content_id)
