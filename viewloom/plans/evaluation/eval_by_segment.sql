-- Mean precision and recall per method for cold, warm and hot users.
-- uses: scored_lists
SELECT
    method_name, CASE WHEN n > 10 THEN 'hot' WHEN n > 3 THEN 'warm' ELSE 'cold' END AS segment,
    count(hits) AS n_evaluated, avg(list_precision) AS precision_at_2,
    avg(list_recall) AS recall_at_2, sum(violations)::BIGINT AS scope_violations
FROM scored_lists
LEFT JOIN (SELECT adventurer_id, count(*) AS n FROM content_views GROUP BY 1) USING (adventurer_id)
GROUP BY 1, 2
HAVING n_evaluated > 0
