-- The catalogue rows of the items in the audience's matrix.
-- uses: audience_weights
SELECT * FROM content_metadata WHERE content_id IN (SELECT content_id FROM audience_weights)
