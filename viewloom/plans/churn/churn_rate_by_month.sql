-- Each publisher's active and churning users at every month start.
-- uses: subscription_events
WITH cutoffs AS (
    SELECT unnest(generate_series(min(day_number) // 24 * 24, max(day_number) - 24, 24)) AS cutoff_day
    FROM subscription_events
), pairs AS (
    SELECT
        publisher_id, cutoff_day,
        max(day_number) FILTER (NOT is_cancel AND day_number <= cutoff_day) AS last_sub,
        max(day_number) FILTER (is_cancel AND day_number <= cutoff_day) AS last_cancel,
        bool_or(is_cancel AND day_number - cutoff_day BETWEEN 1 AND 24) AS churns
    FROM subscription_events, cutoffs
    GROUP BY publisher_id, cutoff_day, adventurer_id
)
SELECT
    publisher_id, cutoff_day, count(*) AS n_active, count(*) FILTER (churns) AS n_churned,
    n_churned / n_active AS churn_rate
FROM pairs
WHERE last_sub IS NOT NULL AND coalesce(last_cancel < last_sub, true)
GROUP BY publisher_id, cutoff_day
