-- The five-number summary of watch share in the five most viewed genres.
-- uses: watched_views
SELECT
    genre_id, count(*) AS n_views, min(watch_pct) AS min_pct,
    quantile_cont(watch_pct, 0.25) AS q1_pct, quantile_cont(watch_pct, 0.5) AS median_pct,
    quantile_cont(watch_pct, 0.75) AS q3_pct, max(watch_pct) AS max_pct
FROM watched_views
WHERE genre_id IS NOT NULL
GROUP BY genre_id
ORDER BY n_views DESC, genre_id
LIMIT 5
