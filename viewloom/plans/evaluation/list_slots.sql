-- One row per slot of the shown lists, empty slots too.
SELECT method_name, adventurer_id, 1 AS slot_no, rec1 AS content_id FROM rec_lists
UNION ALL
SELECT method_name, adventurer_id, 2, rec2 FROM rec_lists
