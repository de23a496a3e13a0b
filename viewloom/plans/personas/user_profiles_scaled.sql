-- The ten behavioural features with mean 0 and population deviation 1.
-- uses: user_profiles
SELECT
    adventurer_id,
    coalesce(
        (COLUMNS(* EXCLUDE (adventurer_id)) - avg(COLUMNS(* EXCLUDE (adventurer_id))) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE (adventurer_id))) OVER (), 0),
        0
    ) AS "\0"
FROM (
    SELECT
        adventurer_id, total_watch_time, avg_watch_time, num_views, unique_content,
        avg_completion_rate, num_subscriptions, num_publishers, num_churns, genre_diversity,
        lang_diversity
    FROM user_profiles
)
