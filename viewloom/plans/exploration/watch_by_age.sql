-- Mean watch share per viewer age.
-- uses: watched_views
SELECT age, count(*) AS n_views, avg(watch_pct) AS mean_pct
FROM watched_views JOIN adventurer_metadata USING (adventurer_id)
WHERE age IS NOT NULL AND watch_pct IS NOT NULL
GROUP BY age
