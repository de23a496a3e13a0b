-- The leading categories of six dimensions.
-- uses: watched_views
WITH categories (dimension, kept, category) AS (
    SELECT 'user_gender', NULL, gender FROM adventurer_metadata
    UNION ALL SELECT 'user_region', 15, region FROM adventurer_metadata
    UNION ALL SELECT 'item_genre', 10, genre_id FROM content_metadata
    UNION ALL SELECT 'view_genre', 15, genre_id FROM watched_views
    UNION ALL SELECT 'view_language', 10, language_code FROM watched_views
    UNION ALL SELECT 'view_rating', NULL, rating::INT::VARCHAR FROM content_views
)
SELECT
    dimension, category, n, 100 * n / sum(n) OVER (PARTITION BY dimension) AS share_pct,
    row_number() OVER (PARTITION BY dimension ORDER BY n DESC, category)::INT AS category_rank
FROM (SELECT *, count(*) AS n FROM categories WHERE category IS NOT NULL GROUP BY ALL)
QUALIFY kept IS NULL OR category_rank <= kept
