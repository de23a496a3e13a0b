-- The day number of each item's release.
-- uses: months
SELECT
    content_id,
    year::BIGINT * 240 + coalesce(month_index, 0) * 24 + coalesce(day_of_month, 1) - 1 AS release_day
FROM content_metadata LEFT JOIN months USING (month)
