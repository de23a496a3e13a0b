-- The audience features and categories of every viewed or catalogued item.
-- uses: item_demographics
SELECT
    content_id, language_code, genre_id, common_region, n_views,
    coalesce(avg_age, 0) AS avg_age, coalesce(gender_ratio, 0) AS gender_ratio
FROM item_demographics FULL JOIN content_metadata USING (content_id)
