-- Each user's longest view of each item once all views have arrived.
-- uses: longest_views
SELECT adventurer_id, content_id, view_id, seconds_viewed, watch_pct, is_engaged, last_day
FROM longest_views
