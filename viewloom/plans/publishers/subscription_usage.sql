-- Each spell with the figures of the distinct views that it covers.
-- uses: subscription_spells, watched_views
SELECT
    s.adventurer_id, s.publisher_id, start_day, end_day, count(view_id) AS n_views,
    coalesce(sum(seconds_viewed), 0)::BIGINT AS total_seconds,
    coalesce(median(seconds_viewed::DOUBLE), 0) AS median_seconds,
    count(view_id) FILTER (v.publisher_id = s.publisher_id) AS n_own_views,
    min(day_number) FILTER (v.publisher_id = s.publisher_id) AS first_own_day,
    max(day_number) FILTER (v.publisher_id = s.publisher_id) AS last_own_day
FROM subscription_spells s
LEFT JOIN (SELECT DISTINCT * FROM watched_views) v
    ON v.adventurer_id = s.adventurer_id AND day_number BETWEEN start_day AND coalesce(end_day, day_number)
GROUP BY ALL
