-- The two most viewed items per language and 60-day window once all views have arrived.
-- uses: watched_views
SELECT
    window_end_day, language_code,
    row_number() OVER (
        PARTITION BY window_end_day, language_code ORDER BY count(DISTINCT view_id) DESC, content_id
    )::INT AS trend_rank,
    content_id, count(DISTINCT view_id) AS n_views
FROM (SELECT *, unnest(range(day_number, day_number + 60)) AS window_end_day FROM watched_views)
WHERE window_end_day % 24 = 23 AND language_code IS NOT NULL
GROUP BY window_end_day, language_code, content_id
QUALIFY trend_rank <= 2
