-- Subscription and cancellation rows with their day numbers.
-- uses: months
SELECT
    adventurer_id, publisher_id, is_cancel,
    year::BIGINT * 240 + coalesce(month_index, 0) * 24 + coalesce(day_of_month, 1) - 1 AS day_number
FROM (SELECT *, false AS is_cancel FROM subscriptions UNION ALL SELECT *, true FROM cancellations)
LEFT JOIN months USING (month)
