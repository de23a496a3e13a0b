-- Mean and median of each profile feature for cold, warm and hot users.
-- uses: user_profiles
WITH features AS (
    UNPIVOT (
        SELECT
            CASE WHEN num_views > 10 THEN 'hot' WHEN num_views > 3 THEN 'warm' ELSE 'cold' END
                AS segment,
            COLUMNS(* EXCLUDE (adventurer_id, median_completion_rate))::DOUBLE
        FROM user_profiles
    ) ON COLUMNS(* EXCLUDE (segment)) INTO NAME feature_name VALUE x
)
SELECT
    segment, feature_name, count(*) AS n_users, 100 * count(*) / sum(count(*)) OVER f AS share_pct,
    avg(x) AS mean_value, median(x) AS median_value,
    CASE WHEN round(max(avg(x)) OVER f - min(avg(x)) OVER f, 9) > 0
        THEN (avg(x) - min(avg(x)) OVER f) / (max(avg(x)) OVER f - min(avg(x)) OVER f)
    END AS scaled_mean
FROM features
GROUP BY segment, feature_name
WINDOW f AS (PARTITION BY feature_name)
