-- Mean age, gender ratio and commonest region of each item's view rows.
WITH viewers AS (
    SELECT * FROM content_views LEFT JOIN adventurer_metadata USING (adventurer_id)
), commonest AS (
    SELECT content_id, region AS common_region
    FROM (SELECT content_id, region, count(*) AS n FROM viewers WHERE region IS NOT NULL GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY n DESC, region) = 1
)
SELECT
    content_id, count(*) AS n_views, avg(age) AS avg_age,
    avg(CASE gender WHEN 'M' THEN 1 WHEN 'NB' THEN 0.5 ELSE 0 END)::DOUBLE AS gender_ratio,
    common_region
FROM viewers LEFT JOIN commonest USING (content_id)
GROUP BY content_id, common_region
