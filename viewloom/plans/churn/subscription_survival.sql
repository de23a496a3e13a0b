-- Each publisher's Kaplan-Meier curve over the durations of its spells.
-- uses: subscription_events, subscription_spells
WITH durations AS (
    SELECT
        publisher_id,
        coalesce(length_days, (SELECT max(day_number) FROM subscription_events) - start_day) AS duration_days,
        count(end_day) AS n_ended, count(*) - count(end_day) AS n_censored
    FROM subscription_spells GROUP BY ALL
), risks AS (
    SELECT
        publisher_id, duration_days,
        (SELECT sum(n_ended + n_censored) FROM durations
         WHERE publisher_id = own.publisher_id AND duration_days >= own.duration_days)::BIGINT AS n_at_risk,
        n_ended, n_censored
    FROM durations own
), curves AS (
    SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY publisher_id ORDER BY duration_days) AS survival
    FROM risks
)
SELECT *, min(duration_days) FILTER (round(survival, 9) <= 0.5) OVER (PARTITION BY publisher_id) AS median_days
FROM curves
