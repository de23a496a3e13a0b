-- Each publisher's active, lapsed and orphaned users once all events have arrived.
-- uses: subscription_status
SELECT
    publisher_id,
    count(*) FILTER (is_active) AS n_active,
    count(*) FILTER (last_cancel_day > last_sub_day) AS n_lapsed,
    count(*) FILTER (last_sub_day IS NULL) AS n_orphans
FROM subscription_status
GROUP BY publisher_id
