-- Every slot that holds an item, as it must come back from the exported files.
-- uses: list_slots
SELECT * FROM list_slots WHERE content_id <> ''
