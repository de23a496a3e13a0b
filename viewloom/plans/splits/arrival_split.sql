-- Distinct views, with the last fifth of the delivery log as the test side.
-- uses: watched_views
SELECT *, row_number() OVER (ORDER BY view_id) > 4 * count(*) OVER () // 5 AS is_test
FROM (SELECT DISTINCT * FROM watched_views)
