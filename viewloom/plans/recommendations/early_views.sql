-- The first four fifths of the delivery log.
-- uses: arrival_split
SELECT * FROM arrival_split WHERE NOT is_test
