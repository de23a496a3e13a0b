-- Mean and median watch share per month name and per day of month.
-- uses: watched_views
SELECT
    period_kind, period_name,
    count(watch_pct) AS n, avg(watch_pct) AS mean_pct, median(watch_pct) AS median_pct
FROM (
    SELECT 'month' AS period_kind, month AS period_name, watch_pct FROM watched_views
    UNION ALL SELECT 'day_of_month', day_of_month::VARCHAR, watch_pct FROM watched_views
)
WHERE period_name IS NOT NULL
GROUP BY period_kind, period_name
