-- Each user's longest view of each item, without bounces.
-- uses: longest_views
SELECT adventurer_id, content_id, view_id, publisher_id, seconds_viewed, rating, day_number, watch_pct
FROM longest_views
WHERE is_engaged
