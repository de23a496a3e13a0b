-- Each user's longest view of each item.
-- uses: watched_views
SELECT
    *,
    coalesce(watch_pct >= 0.05 OR seconds_viewed >= 30, false) AS is_engaged,
    max(day_number) OVER (PARTITION BY adventurer_id, content_id) AS last_day
FROM watched_views
QUALIFY row_number() OVER (
    PARTITION BY adventurer_id, content_id ORDER BY seconds_viewed DESC NULLS LAST, view_id
) = 1
