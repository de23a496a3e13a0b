-- Each method's known users: in all, by language and in the three leading regions.
WITH served AS (
    SELECT *
    FROM (SELECT DISTINCT method_name, adventurer_id FROM rec_lists)
    JOIN adventurer_metadata USING (adventurer_id)
), categories (method_name, dimension, category, age) AS (
    SELECT method_name, 'all', 'all', age FROM served
    UNION ALL SELECT method_name, 'language', primary_language, age FROM served
    UNION ALL SELECT method_name, 'region', region, age FROM served
)
SELECT method_name, dimension, category, count(*) AS n_users, min(age) AS min_age, max(age) AS max_age
FROM categories
WHERE category IS NOT NULL
GROUP BY method_name, dimension, category
QUALIFY dimension <> 'region'
    OR row_number() OVER (PARTITION BY method_name, dimension ORDER BY count(*) DESC, category) <= 3
