-- All distinct views in time order, cut 60/20/20.
-- uses: watched_views
SELECT
    view_id, day_number, view_no,
    CASE WHEN view_no <= 3 * n // 5 THEN 'train' WHEN view_no <= 4 * n // 5 THEN 'validation'
        ELSE 'test' END AS side
FROM (
    SELECT *, row_number() OVER (ORDER BY day_number, view_id) AS view_no, count(*) OVER () AS n
    FROM (SELECT DISTINCT view_id, day_number FROM watched_views)
)
