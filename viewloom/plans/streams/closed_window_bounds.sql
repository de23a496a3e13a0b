-- Each closed window's distinct views, and those that are punctual and so must be in its figures.
-- uses: watched_views
SELECT
    publisher_id, window_end_day, count(*) AS n_views, count(*) FILTER (is_punctual) AS n_punctual,
    count(*) FILTER (is_engaged) AS n_engaged, count(*) FILTER (is_engaged AND is_punctual) AS n_both
FROM (
    SELECT *, unnest(range(day_number, day_number + 60)) AS window_end_day
    FROM (
        SELECT
            *, watch_pct >= 0.05 OR seconds_viewed >= 30 AS is_engaged,
            max(day_number) OVER (ORDER BY view_id) < day_number + 24 AS is_punctual
        FROM (SELECT DISTINCT * FROM watched_views)
    )
)
WHERE (window_end_day + 1) % 24 = 0 AND window_end_day + 24 < (SELECT max(day_number) FROM watched_views)
GROUP BY ALL
