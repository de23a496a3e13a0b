-- Per publisher: the cancellations that ended a spell, and how often and how soon users came back.
-- uses: subscription_spells
WITH lapses AS (
    SELECT ended.publisher_id, min(later.start_day) - ended.end_day AS gap_days
    FROM subscription_spells ended
    LEFT JOIN subscription_spells later
        ON later.adventurer_id = ended.adventurer_id AND later.publisher_id = ended.publisher_id
        AND later.start_day > ended.end_day
    WHERE ended.end_day IS NOT NULL
    GROUP BY ended.adventurer_id, ended.publisher_id, ended.end_day
)
SELECT
    publisher_id, count(*) AS n_lapses, count(gap_days) AS n_returns,
    count(gap_days) / count(*) AS return_rate,
    avg(gap_days) AS mean_gap_days, median(gap_days::DOUBLE) AS median_gap_days
FROM lapses
GROUP BY publisher_id
