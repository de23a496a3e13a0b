-- Each publisher's distinct views by the first reason to reject them, and its verdict.
-- uses: watched_views, release_days
SELECT
    publisher_id, count(*) AS n_views,
    count(*) FILTER (reason = 1) AS n_unknown_user, count(*) FILTER (reason = 2) AS n_unknown_item,
    count(*) FILTER (reason = 3) AS n_bad_seconds, count(*) FILTER (reason = 4) AS n_before_release,
    count(*) FILTER (reason IS NULL AND (watch_pct >= 0.05 OR seconds_viewed >= 30)) AS n_engaged,
    n_engaged > 0 AND count(reason) * 50 <= n_views AS is_published,
    if(is_published, n_views - count(reason), 0) AS n_published
FROM (
    SELECT DISTINCT *, CASE
        WHEN adventurer_id NOT IN (SELECT adventurer_id FROM adventurer_metadata) THEN 1
        WHEN release_day IS NULL THEN 2
        WHEN coalesce(seconds_viewed, -1) < 0 THEN 3
        WHEN day_number < release_day THEN 4
    END AS reason
    FROM watched_views LEFT JOIN release_days USING (content_id)
)
GROUP BY publisher_id
