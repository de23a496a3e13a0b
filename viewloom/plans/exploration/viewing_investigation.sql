-- Sizes, id range, date span and balance of engagement of the data set.
-- uses: watched_views
SELECT
    n_users, n_items, n_publishers,
    n_items / nullif(n_publishers, 0) AS items_per_publisher,
    n_users / nullif(n_publishers, 0) AS users_per_publisher,
    (SELECT string_agg(content_id, ',' ORDER BY content_id)
     FROM (SELECT content_id FROM content_metadata ORDER BY 1 LIMIT 10)) AS first_item_ids,
    (SELECT string_agg(content_id, ',' ORDER BY content_id)
     FROM (SELECT content_id FROM content_metadata ORDER BY 1 DESC LIMIT 10)) AS last_item_ids,
    first_day, last_day, last_day - first_day AS span_days, n_low, n_mid, n_high,
    n_low > 1.5 * n_high OR n_high > 1.5 * n_low AS is_bimodal
FROM (
    SELECT
        (SELECT count(*) FROM adventurer_metadata) AS n_users,
        (SELECT count(*) FROM content_metadata) AS n_items,
        count(DISTINCT publisher_id) AS n_publishers,
        min(day_number) AS first_day,
        max(day_number) AS last_day,
        count(*) FILTER (watch_pct < 0.3) AS n_low,
        count(*) FILTER (watch_pct BETWEEN 0.3 AND 0.7) AS n_mid,
        count(*) FILTER (watch_pct > 0.7) AS n_high
    FROM watched_views
)
