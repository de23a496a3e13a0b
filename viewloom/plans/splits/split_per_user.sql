-- Each user's distinct views cut 80/20, by time and by item order.
-- uses: watched_views
SELECT
    view_id, adventurer_id,
    CASE WHEN by_time <= 4 * n // 5 THEN 'train' ELSE 'test' END AS time_side,
    CASE WHEN n < 5 OR by_item <= 4 * n // 5 THEN 'train' ELSE 'test' END AS item_side
FROM (
    SELECT
        *, count(*) OVER (PARTITION BY adventurer_id) AS n,
        row_number() OVER (PARTITION BY adventurer_id ORDER BY day_number, view_id) AS by_time,
        row_number() OVER (PARTITION BY adventurer_id ORDER BY content_id, view_id) AS by_item
    FROM (SELECT DISTINCT * FROM watched_views)
)
