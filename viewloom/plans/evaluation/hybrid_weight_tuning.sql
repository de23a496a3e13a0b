-- Precision of five hybrid weights on the validation and the test side.
-- uses: split_global_temporal, watched_views, global_train_views as content_views, candidate_scores
WITH alphas AS (
    SELECT unnest([50, 55, 60, 65, 70]) AS alpha_pct
), recs AS (
    SELECT alpha_pct, adventurer_id, content_id
    FROM alphas, candidate_scores
    QUALIFY row_number() OVER (
        PARTITION BY alpha_pct, adventurer_id
        ORDER BY round((alpha_pct * collab_score + (100 - alpha_pct) * content_score) / 100, 9) DESC,
            content_id
    ) <= 2
), liked AS (
    SELECT side, adventurer_id, list(DISTINCT content_id) AS likes
    FROM watched_views JOIN split_global_temporal USING (view_id)
    WHERE watch_pct >= 0.5 GROUP BY side, adventurer_id
), results AS (
    SELECT
        alpha_pct, side, count(DISTINCT adventurer_id) AS n_users, count(content_id) AS n_recs,
        count(*) FILTER (list_contains(likes, content_id)) AS hits,
        coalesce(hits / nullif(n_recs, 0), 0) AS precision_at_2
    FROM (SELECT *, unnest(['validation', 'test']) AS side FROM alphas)
    LEFT JOIN (SELECT * FROM recs JOIN liked USING (adventurer_id)) USING (alpha_pct, side)
    GROUP BY alpha_pct, side
)
SELECT *, alpha_pct = (
    SELECT alpha_pct FROM results WHERE side = 'validation'
    ORDER BY precision_at_2 DESC, alpha_pct LIMIT 1
) AS is_chosen
FROM results
