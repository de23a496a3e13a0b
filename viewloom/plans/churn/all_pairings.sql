-- Every subscription row by day 2456424 with every cancellation row of its user and publisher.
-- uses: subscription_events
SELECT
    adventurer_id, publisher_id, s.day_number AS start_day, c.day_number AS end_day,
    c.day_number - s.day_number AS known_length
FROM (SELECT * FROM subscription_events WHERE NOT is_cancel AND day_number <= 2456424) s
LEFT JOIN (SELECT * FROM subscription_events WHERE is_cancel) c USING (adventurer_id, publisher_id)
