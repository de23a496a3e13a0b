-- Methods ranked by mean precision per list.
-- uses: scored_lists
SELECT
    *, 100 * (nullif(precision_at_2, 0) - 0.02) / 0.02 AS lift_pct,
    row_number() OVER (ORDER BY round(precision_at_2, 9) DESC, method_name)::INT AS method_rank
FROM (
    SELECT
        method_name, count(hits) AS n_evaluated, avg(list_precision) AS precision_at_2,
        avg(list_recall) AS recall_at_2, sum(violations)::BIGINT AS scope_violations
    FROM scored_lists GROUP BY method_name HAVING n_evaluated > 0
)
