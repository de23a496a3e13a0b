-- The share of each genre and language among a method's items and in the catalogue.
-- uses: list_slots
WITH categories (content_id, dimension, category) AS (
    SELECT content_id, 'genre_id', genre_id FROM content_metadata
    UNION ALL SELECT content_id, 'language_code', language_code FROM content_metadata
), recommended AS (
    SELECT
        method_name, dimension, category, count(*) AS n_items,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY method_name, dimension) AS rec_pct
    FROM (SELECT DISTINCT method_name, content_id FROM list_slots) JOIN categories USING (content_id)
    GROUP BY method_name, dimension, category
), available AS (
    SELECT
        dimension, category, 100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS catalog_pct
    FROM categories WHERE category IS NOT NULL GROUP BY dimension, category
)
SELECT * FROM recommended JOIN available USING (dimension, category)
