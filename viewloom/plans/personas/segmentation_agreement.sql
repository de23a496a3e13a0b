-- Adjusted Rand index and normalised mutual information of region and language.
WITH users AS (
    SELECT
        region, primary_language, count(*) OVER ()::DOUBLE AS n,
        count(*) OVER (PARTITION BY region)::DOUBLE AS a,
        count(*) OVER (PARTITION BY primary_language)::DOUBLE AS b,
        count(*) OVER (PARTITION BY region, primary_language)::DOUBLE AS cell
    FROM adventurer_metadata
    WHERE region IS NOT NULL AND primary_language IS NOT NULL
)
SELECT
    count(*) AS n_users,
    count(DISTINCT region) AS n_groups_a,
    count(DISTINCT primary_language) AS n_groups_b,
    if(bool_and(cell = a AND cell = b), 1,
        (sum(cell - 1) - sum(a - 1) * sum(b - 1) / sum(n - 1))
        / (sum(a + b - 2) / 2 - sum(a - 1) * sum(b - 1) / sum(n - 1))) AS ari,
    if(bool_and(cell = a AND cell = b), 1,
        avg(ln(cell * n / (a * b))) / avg((ln(n / a) + ln(n / b)) / 2)) AS nmi
FROM users
