-- Thirty users from three tiers with three hybrid items each, or else the most popular.
-- uses: user_activity, three_best_items
WITH banded AS (
    SELECT *, CASE WHEN level > 15 THEN 'high' WHEN level >= 5 THEN 'medium'
        WHEN level >= 2 THEN 'low' END AS band
    FROM user_activity
), tiered AS (
    SELECT *, if(
        band IS NOT NULL AND row_number() OVER (PARTITION BY band ORDER BY user_rank) <= 10,
        band, 'top_up'
    ) AS tier
    FROM banded
), lists AS (
    SELECT *, if(len(hybrid) < 3, popular, hybrid) AS items FROM three_best_items
)
SELECT
    adventurer_id, tier, items[1] AS rec1, items[2] AS rec2, items[3] AS rec3,
    len(hybrid) < 3 AS used_fallback
FROM tiered JOIN lists USING (adventurer_id)
ORDER BY tier = 'top_up', user_rank
LIMIT 30
