-- Whether each distinct recommendation was watched or liked, and how popular its item is.
-- uses: list_slots, audience_views
WITH own AS (
    SELECT
        adventurer_id, content_id, count(*) AS n, max(watch_pct) AS best_pct,
        first(watch_pct ORDER BY view_id) AS first_watch_pct
    FROM audience_views GROUP BY adventurer_id, content_id
)
SELECT
    method_name, adventurer_id, content_id, n IS NOT NULL AS watched,
    coalesce(best_pct >= 0.5, false) AS liked, first_watch_pct, coalesce(n_views, 0) AS item_views,
    100 * item_views / (SELECT nullif(count(*), 0) FROM audience_views) AS view_share_pct
FROM (SELECT DISTINCT * EXCLUDE (slot_no) FROM list_slots WHERE content_id IS NOT NULL)
LEFT JOIN own USING (adventurer_id, content_id)
LEFT JOIN (SELECT content_id, count(*) AS n_views FROM audience_views GROUP BY 1) USING (content_id)
