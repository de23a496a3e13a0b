-- Churn features at day 2456424 from a table `spells` of user, publisher, start_day, end_day and
-- known_length, which is null for a spell that does not count as ended.
-- uses: watched_views
WITH described AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY adventurer_id, publisher_id) AS num_subscriptions,
        coalesce(avg(known_length) OVER (PARTITION BY adventurer_id), 0) AS avg_sub_length_user,
        avg((known_length IS NOT NULL)::INT) OVER (PARTITION BY publisher_id) AS pub_churn_rate,
        coalesce(avg(known_length) OVER (PARTITION BY publisher_id), 30) AS pub_avg_sub_length
    FROM spells
), active AS (
    SELECT * FROM described
    WHERE end_day IS NULL OR end_day > 2456424
    QUALIFY row_number() OVER (
        PARTITION BY adventurer_id, publisher_id ORDER BY start_day DESC, end_day
    ) = 1
)
SELECT
    a.adventurer_id, a.publisher_id, 2456424 - start_day AS days_subbed,
    num_subscriptions, avg_sub_length_user,
    count(view_id) AS num_content_viewed,
    coalesce(sum(seconds_viewed), 0)::BIGINT AS total_seconds_viewed,
    coalesce(median(seconds_viewed::DOUBLE), 0) AS median_seconds_viewed,
    2456424 - max(coalesce(day_number, start_day)) AS days_since_last_view,
    coalesce(age, 25) AS age, pub_churn_rate, pub_avg_sub_length,
    coalesce(end_day <= 2456424 + 24, false)::INT AS churn
FROM active a
LEFT JOIN adventurer_metadata u ON u.adventurer_id = a.adventurer_id
LEFT JOIN watched_views v
    ON v.adventurer_id = a.adventurer_id AND day_number BETWEEN start_day AND 2456424
GROUP BY ALL
