-- The variety of each method's items against the items that the audience viewed.
-- uses: list_slots, audience_views
SELECT
    *,
    100 * unique_items / nullif(scope_items, 0) AS coverage_pct,
    100 * (unique_items - out_of_scope_items) / nullif(scope_items, 0) AS in_scope_coverage_pct,
    unique_items / nullif(n_recs, 0) AS diversity_ratio
FROM (
    SELECT
        method_name, count(content_id) AS n_recs, count(DISTINCT content_id) AS unique_items,
        (SELECT count(DISTINCT content_id) FROM audience_views) AS scope_items,
        count(DISTINCT content_id) FILTER (content_id NOT IN (SELECT content_id FROM audience_views))
            AS out_of_scope_items
    FROM list_slots GROUP BY method_name
)
