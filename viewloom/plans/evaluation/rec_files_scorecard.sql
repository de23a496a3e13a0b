-- Three recommenders' lists, judged as if they were the table rec_lists.
-- uses: compare_methods as rec_lists, scored_lists, eval_similarity_credit, rec_diversity_coverage
SELECT accuracy.*, similar_precision, unique_items, coverage_pct, method_rank
FROM (
    SELECT
        method_name, count(*) AS n_lists, count(hits) AS n_evaluated, avg(list_precision) AS precision_at_2,
        avg(list_recall) AS recall_at_2, sum(violations)::BIGINT AS scope_violations
    FROM scored_lists GROUP BY method_name
) accuracy
JOIN eval_similarity_credit USING (method_name)
JOIN rec_diversity_coverage USING (method_name)
