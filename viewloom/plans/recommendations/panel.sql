-- The users who were shown a list.
SELECT DISTINCT adventurer_id FROM rec_lists
