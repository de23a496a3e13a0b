-- Twenty users from three tiers, of whom those with two hybrid items stay.
-- uses: user_activity, three_best_items
WITH banded AS (
    SELECT *, CASE WHEN level >= 10 THEN 'high' WHEN level >= 5 THEN 'medium'
        WHEN level >= 3 THEN 'low' END AS band
    FROM user_activity
), tiered AS (
    SELECT *, if(
        band IS NOT NULL
            AND row_number() OVER (PARTITION BY band ORDER BY user_rank) <= if(band = 'high', 10, 5),
        band, 'top_up'
    ) AS tier
    FROM banded
)
SELECT adventurer_id, tier, activity, hybrid[1] AS rec1, hybrid[2] AS rec2
FROM (SELECT * FROM tiered ORDER BY tier = 'top_up', user_rank LIMIT 20)
JOIN three_best_items USING (adventurer_id)
WHERE len(hybrid) >= 2
