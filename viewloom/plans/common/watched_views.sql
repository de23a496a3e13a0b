-- Every view row with its day number, its watch share and its item's attributes.
-- uses: months
SELECT
    v.*, c.minutes, c.genre_id, c.language_code,
    v.year::BIGINT * 240 + coalesce(month_index, 0) * 24 + coalesce(v.day_of_month, 1) - 1
        AS day_number,
    CASE WHEN seconds_viewed IS NOT NULL AND minutes > 0
        THEN least(greatest(seconds_viewed::DOUBLE / (minutes::BIGINT * 60), 0), 1)
    END AS watch_pct
FROM content_views v
LEFT JOIN content_metadata c ON c.content_id = v.content_id
LEFT JOIN months m ON m.month = v.month
