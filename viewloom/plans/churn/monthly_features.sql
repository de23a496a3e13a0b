-- The churn features of the pairs that are active on the training day and on each of the three score days.
-- uses: subscription_spells, watched_views
WITH known AS (
    SELECT *, CASE WHEN end_day <= cutoff_day THEN length_days END AS known_length
    FROM subscription_spells JOIN range(2456424, 2456497, 24) AS days(cutoff_day) ON start_day <= cutoff_day
), latest AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY cutoff_day, adventurer_id, publisher_id) AS num_subscriptions,
        coalesce(avg(known_length) OVER (PARTITION BY cutoff_day, adventurer_id), 0) AS avg_sub_length_user,
        avg((known_length IS NOT NULL)::INT) OVER (PARTITION BY cutoff_day, publisher_id) AS pub_churn_rate,
        coalesce(avg(known_length) OVER (PARTITION BY cutoff_day, publisher_id), 30) AS pub_avg_sub_length
    FROM known
    QUALIFY start_day = max(start_day) OVER (PARTITION BY cutoff_day, adventurer_id, publisher_id)
)
SELECT
    cutoff_day, a.adventurer_id, a.publisher_id, cutoff_day - start_day AS days_subbed,
    num_subscriptions, avg_sub_length_user,
    count(view_id) AS num_content_viewed,
    coalesce(sum(seconds_viewed), 0)::BIGINT AS total_seconds_viewed,
    coalesce(median(seconds_viewed::DOUBLE), 0) AS median_seconds_viewed,
    min(cutoff_day - coalesce(day_number, start_day)) AS days_since_last_view,
    coalesce(age, 25) AS age, pub_churn_rate, pub_avg_sub_length
FROM latest a
LEFT JOIN adventurer_metadata u ON u.adventurer_id = a.adventurer_id
LEFT JOIN watched_views v
    ON v.adventurer_id = a.adventurer_id AND day_number BETWEEN start_day AND cutoff_day
WHERE known_length IS NULL
GROUP BY ALL
