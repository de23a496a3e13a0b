-- The month names in calendar order.
SELECT *
FROM (VALUES
    ('Frostmere', 0), ('Emberfall', 1), ('Lunaris', 2), ('Verdantia', 3), ('Solstice', 4),
    ('Duskveil', 5), ('Starshade', 6), ('Aurorath', 7), ('Mysthaven', 8), ('Eclipsion', 9)
) AS names (month, month_index)
