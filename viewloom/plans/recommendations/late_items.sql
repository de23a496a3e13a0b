-- What the broadest publisher's subscribers viewed in the last fifth of the delivery log.
-- uses: arrival_split, broadest_subscribers
SELECT DISTINCT adventurer_id, content_id
FROM arrival_split SEMI JOIN broadest_subscribers USING (adventurer_id)
WHERE is_test
