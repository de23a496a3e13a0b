-- Whether each user and publisher is subscribed after their latest event.
-- uses: subscription_events
SELECT
    adventurer_id, publisher_id,
    max(day_number) FILTER (NOT is_cancel) AS last_sub_day,
    max(day_number) FILTER (is_cancel) AS last_cancel_day,
    max(day_number) AS last_event_day,
    last_sub_day IS NOT NULL AND coalesce(last_cancel_day <= last_sub_day, true) AS is_active
FROM subscription_events
GROUP BY adventurer_id, publisher_id
