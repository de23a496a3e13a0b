-- Each known user's viewing, taste and subscription record.
-- uses: clean_views
WITH viewing AS (
    SELECT
        adventurer_id,
        sum(seconds_viewed)::BIGINT AS total_watch_time, avg(seconds_viewed) AS avg_watch_time,
        count(*) AS num_views, avg(watch_pct) AS avg_completion_rate,
        median(watch_pct) AS median_completion_rate, count(DISTINCT content_id) AS unique_content
    FROM clean_views GROUP BY adventurer_id
), subscribing AS (
    SELECT adventurer_id, count(*) AS num_subscriptions, count(DISTINCT publisher_id) AS num_publishers
    FROM subscriptions GROUP BY adventurer_id
), cancelling AS (
    SELECT adventurer_id, count(*) AS num_churns FROM cancellations GROUP BY adventurer_id
), taste AS (
    SELECT
        adventurer_id, count(DISTINCT genre_id) AS genre_diversity,
        count(DISTINCT language_code) AS lang_diversity
    FROM clean_views JOIN content_metadata USING (content_id) GROUP BY adventurer_id
)
SELECT adventurer_id, coalesce(COLUMNS(* EXCLUDE (adventurer_id)), 0) AS "\0"
FROM (SELECT adventurer_id, age FROM adventurer_metadata)
LEFT JOIN viewing USING (adventurer_id)
LEFT JOIN subscribing USING (adventurer_id)
LEFT JOIN cancelling USING (adventurer_id)
LEFT JOIN taste USING (adventurer_id)
