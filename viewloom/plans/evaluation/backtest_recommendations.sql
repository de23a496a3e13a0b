-- Four methods' lists, made from each user's earlier views.
-- uses: user_train_views as content_views, ranked_candidates, rec_trending
SELECT method_name, adventurer_id, content_id FROM ranked_candidates WHERE rec_rank <= 2
UNION ALL
SELECT 'trending', adventurer_id, content_id FROM rec_trending
