-- The train side of the split by item order, as one model.
-- uses: holdout_pairs
SELECT 'train' AS model, adventurer_id, content_id FROM holdout_pairs WHERE item_side = 'train'
