-- The spells started by day 2456424, with the lengths that were known on that day.
-- uses: subscription_spells
SELECT *, CASE WHEN end_day <= 2456424 THEN length_days END AS known_length
FROM subscription_spells
WHERE start_day <= 2456424
