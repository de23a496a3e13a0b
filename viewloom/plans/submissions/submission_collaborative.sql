-- The thirty most active users with three items by co-viewing, continued with popular ones.
-- uses: user_activity, three_best_items
SELECT
    adventurer_id, user_rank, items[1] AS rec1, items[2] AS rec2, items[3] AS rec3,
    (least(len(items), 3) - len(collaborative))::INT AS n_filled
FROM (
    SELECT
        *, collaborative || [item FOR item IN popular IF NOT list_contains(collaborative, item)] AS items
    FROM user_activity JOIN three_best_items USING (adventurer_id)
)
WHERE user_rank <= 30
