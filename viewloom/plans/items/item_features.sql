-- Standardised duration and one-hot genre and language of each item.
SELECT
    content_id, 'duration_scaled' AS feature_name,
    coalesce((minutes - avg(minutes) OVER ()) / nullif(stddev_pop(minutes) OVER (), 0), 0)
        AS feature_value
FROM content_metadata
UNION ALL
SELECT content_id, 'genre_' || genre_id, 1 FROM content_metadata WHERE genre_id IS NOT NULL
UNION ALL
SELECT content_id, 'lang_' || language_code, 1 FROM content_metadata WHERE language_code IS NOT NULL
