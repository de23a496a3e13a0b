-- The view rows on the train side of the split of all views by time.
-- uses: split_global_temporal
SELECT * FROM content_views
WHERE view_id IN (SELECT view_id FROM split_global_temporal WHERE side = 'train')
