-- The users of the audience's matrix, ranked by activity.
-- uses: audience_weights
SELECT
    *, round(activity, 9) AS level,
    row_number() OVER (ORDER BY round(activity, 9) DESC, adventurer_id)::INT AS user_rank
FROM (SELECT adventurer_id, sum(weight) AS activity FROM audience_weights GROUP BY adventurer_id)
