-- Three methods' lists for the panel, and how many slots each method fills.
-- uses: panel as served, trending_lists, ranked_candidates
WITH recs AS (
    SELECT method_name, adventurer_id, rec_rank, content_id FROM ranked_candidates WHERE rec_rank <= 2
    UNION ALL SELECT 'trending', adventurer_id, rec_rank, content_id FROM trending_lists
), lists AS (
    SELECT
        method_name, adventurer_id,
        max(content_id) FILTER (rec_rank = 1) AS rec1, max(content_id) FILTER (rec_rank = 2) AS rec2
    FROM (SELECT *, unnest(['collaborative', 'hybrid', 'trending']) AS method_name FROM served)
    LEFT JOIN recs USING (method_name, adventurer_id)
    GROUP BY method_name, adventurer_id
)
SELECT *, 100 * (count(rec1) OVER m + count(rec2) OVER m) / (2 * count(*) OVER m) AS success_pct
FROM lists
WINDOW m AS (PARTITION BY method_name)
