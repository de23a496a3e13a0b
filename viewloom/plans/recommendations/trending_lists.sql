-- For each user in a table `served`: the two most viewed items of their pool.
-- uses: audience_views
WITH aged AS (
    SELECT *, max(day_number) OVER () - day_number AS days_ago FROM audience_views
), recent AS (
    SELECT * FROM aged
    WHERE days_ago < (SELECT if(count(*) < 100, 120, 60) FROM aged WHERE days_ago < 60)
), pools (basis, pool_language, content_id, n_views) AS (
    SELECT 'language', language_code, content_id, count(*) FROM recent
    WHERE language_code IS NOT NULL GROUP BY language_code, content_id
    UNION ALL SELECT 'recent', '', content_id, count(*) FROM recent GROUP BY content_id
    UNION ALL SELECT 'overall', '', content_id, count(*) FROM aged GROUP BY content_id
), first_choices AS (
    SELECT
        adventurer_id,
        if(primary_language IN (SELECT language_code FROM recent), 'language', 'recent') AS basis,
        if(primary_language IN (SELECT language_code FROM recent), primary_language, '')
            AS pool_language
    FROM (SELECT DISTINCT adventurer_id FROM served)
    LEFT JOIN adventurer_metadata USING (adventurer_id)
), choices (adventurer_id, basis, pool_language) AS (
    SELECT
        adventurer_id,
        if(count(content_id) < 2, 'overall', basis), if(count(content_id) < 2, '', pool_language)
    FROM first_choices LEFT JOIN pools USING (basis, pool_language)
    GROUP BY adventurer_id, basis, pool_language
)
SELECT
    adventurer_id,
    row_number() OVER (PARTITION BY adventurer_id ORDER BY n_views DESC, content_id)::INT AS rec_rank,
    content_id, n_views, basis
FROM choices JOIN pools USING (basis, pool_language)
QUALIFY rec_rank <= 2
