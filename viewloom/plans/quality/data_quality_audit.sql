-- Missing values, duplicates, ranges and broken constraints of the five raw tables.
-- uses: watched_views, release_days
WITH nulls AS (
    UNPIVOT (
        SELECT 'content_views' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM content_views
        UNION ALL BY NAME
        SELECT 'content_metadata' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
        FROM content_metadata
        UNION ALL BY NAME
        SELECT 'adventurer_metadata' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
        FROM adventurer_metadata
        UNION ALL BY NAME
        SELECT 'subscriptions' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM subscriptions
        UNION ALL BY NAME
        SELECT 'cancellations' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM cancellations
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE n
), sizes (table_name, n, n_distinct) AS (
    SELECT 'content_views', count(*), count(DISTINCT t) FROM content_views t
    UNION ALL SELECT 'content_metadata', count(*), count(DISTINCT t) FROM content_metadata t
    UNION ALL SELECT 'adventurer_metadata', count(*), count(DISTINCT t) FROM adventurer_metadata t
    UNION ALL SELECT 'subscriptions', count(*), count(DISTINCT t) FROM subscriptions t
    UNION ALL SELECT 'cancellations', count(*), count(DISTINCT t) FROM cancellations t
), views AS (
    SELECT *, CASE WHEN watch_pct IS NOT NULL
        THEN greatest(seconds_viewed, 0)::DOUBLE / (minutes::BIGINT * 60) END AS watch_ratio
    FROM watched_views LEFT JOIN release_days USING (content_id)
)
SELECT table_name, 'nulls:' || column_name AS metric, n::DOUBLE AS metric_value FROM nulls
UNION ALL SELECT table_name, 'rows', n FROM sizes
UNION ALL SELECT table_name, 'duplicate_rows', n - n_distinct FROM sizes
UNION ALL SELECT 'content_views', 'duplicate_pairs',
    count(*) - count(DISTINCT (adventurer_id, content_id)) FROM views
UNION ALL SELECT 'content_views', 'rating_coverage_pct',
    100 * count(rating) / nullif(count(*), 0) FROM views
UNION ALL SELECT 'content_views', 'longer_than_item', count(*) FROM views
    WHERE seconds_viewed > minutes::BIGINT * 60
UNION ALL SELECT 'content_views', 'before_release', count(*) FROM views
    WHERE day_number < release_day
UNION ALL SELECT 'content_views', 'watch_ratio_min', min(watch_ratio) FROM views
UNION ALL SELECT 'content_views', 'watch_ratio_max', max(watch_ratio) FROM views
UNION ALL SELECT 'content_views', 'watch_ratio_mean', avg(watch_ratio) FROM views
UNION ALL SELECT 'adventurer_metadata', 'age_min', min(age) FROM adventurer_metadata
UNION ALL SELECT 'adventurer_metadata', 'age_max', max(age) FROM adventurer_metadata
UNION ALL SELECT 'adventurer_metadata', 'age_mean', avg(age) FROM adventurer_metadata
UNION ALL SELECT 'adventurer_metadata', 'age_over_1000', count(*) FROM adventurer_metadata
    WHERE age > 1000
