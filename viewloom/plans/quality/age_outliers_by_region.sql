-- Users over 1000 years old per region.
SELECT region, count(*) AS n_users, avg(age) AS mean_age
FROM adventurer_metadata
WHERE age > 1000 AND region IS NOT NULL
GROUP BY region
