-- Four methods scored on users' later likes, by segment.
-- uses: audience_views, split_per_user, backtest_recommendations
WITH users AS (
    SELECT
        adventurer_id, count(DISTINCT view_id) FILTER (time_side = 'train') AS n,
        list(DISTINCT content_id) FILTER (time_side = 'test' AND watch_pct >= 0.5) AS likes
    FROM audience_views JOIN split_per_user USING (view_id, adventurer_id)
    GROUP BY adventurer_id
), evaluated AS (
    SELECT
        *, CASE WHEN n > 10 THEN 'hot' WHEN n > 3 THEN 'warm' ELSE 'cold' END AS segment,
        unnest(['collaborative', 'content', 'hybrid', 'trending']) AS method_name
    FROM users WHERE likes IS NOT NULL
)
SELECT
    method_name, segment, count(DISTINCT adventurer_id) AS n_users, count(content_id) AS n_recs,
    count(*) FILTER (list_contains(likes, content_id)) AS hits,
    count(DISTINCT content_id) AS unique_items,
    coalesce(hits / nullif(n_recs, 0), 0) AS precision_at_2, hits / n_likes AS recall_at_2
FROM (SELECT *, sum(len(likes)) OVER (PARTITION BY method_name, segment) AS n_likes FROM evaluated)
LEFT JOIN backtest_recommendations USING (method_name, adventurer_id)
GROUP BY method_name, segment, n_likes
