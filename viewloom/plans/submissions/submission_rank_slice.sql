-- The users ranked 1-15 and 21-25 by view rows, of whom those with two hybrid items stay.
-- uses: audience_views, three_best_items
SELECT adventurer_id, user_rank, n_views, hybrid[1] AS rec1, hybrid[2] AS rec2
FROM (
    SELECT
        adventurer_id, count(*) AS n_views,
        row_number() OVER (ORDER BY count(*) DESC, adventurer_id)::INT AS user_rank
    FROM audience_views GROUP BY adventurer_id
)
JOIN three_best_items USING (adventurer_id)
WHERE (user_rank <= 15 OR user_rank BETWEEN 21 AND 25) AND len(hybrid) >= 2
