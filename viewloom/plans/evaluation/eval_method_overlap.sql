-- Items and shared recommendations of every two methods.
-- uses: list_slots
WITH methods AS (
    SELECT
        method_name, count(DISTINCT content_id) AS n_items,
        coalesce(list(DISTINCT adventurer_id || ',' || content_id) FILTER (content_id IS NOT NULL), [])
            AS pairs
    FROM list_slots GROUP BY method_name
)
SELECT
    a.method_name AS method_a, b.method_name AS method_b, a.n_items AS items_a, b.n_items AS items_b,
    b.n_items - a.n_items AS item_change, len(a.pairs) AS pairs_a,
    len(list_intersect(a.pairs, b.pairs)) AS shared_pairs,
    100 * shared_pairs / nullif(pairs_a, 0) AS overlap_pct
FROM methods a, methods b
WHERE a.method_name <> b.method_name
