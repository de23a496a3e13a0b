-- Each subscription day with the first cancellation on or after it.
-- uses: subscription_events
SELECT
    s.adventurer_id, s.publisher_id, s.day_number AS start_day,
    min(c.day_number) AS end_day, min(c.day_number) - s.day_number AS length_days
FROM subscription_events s
LEFT JOIN (SELECT * FROM subscription_events WHERE is_cancel) c
    ON c.adventurer_id = s.adventurer_id AND c.publisher_id = s.publisher_id
    AND c.day_number >= s.day_number
WHERE NOT s.is_cancel
GROUP BY s.adventurer_id, s.publisher_id, s.day_number
