-- Rows per table and day number, and how many of them needed a default month or day.
-- uses: months
SELECT
    table_name,
    year::BIGINT * 240 + coalesce(month_index, 0) * 24 + coalesce(day_of_month, 1) - 1 AS day_number,
    count(*) AS n_rows,
    count(*) FILTER (month_index IS NULL OR day_of_month IS NULL) AS n_defaulted
FROM (
    SELECT 'content_views' AS table_name, year, month, day_of_month FROM content_views
    UNION ALL SELECT 'subscriptions', year, month, day_of_month FROM subscriptions
    UNION ALL SELECT 'cancellations', year, month, day_of_month FROM cancellations
)
LEFT JOIN months USING (month)
GROUP BY 1, 2
