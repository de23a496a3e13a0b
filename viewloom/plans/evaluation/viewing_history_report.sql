-- The distinct views of the users who were shown a list, from least to most watched.
-- uses: watched_views, item_demographics
SELECT
    view_id, adventurer_id,
    row_number() OVER (PARTITION BY adventurer_id ORDER BY watch_pct NULLS LAST, view_id)::INT
        AS history_rank,
    content_id, playlist_id, genre_id, language_code, avg_age, gender_ratio, watch_pct
FROM (SELECT DISTINCT * FROM watched_views SEMI JOIN rec_lists USING (adventurer_id))
LEFT JOIN (SELECT * FROM item_demographics SEMI JOIN content_metadata USING (content_id))
    USING (content_id)
