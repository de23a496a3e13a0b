-- A paired test of every two methods' precision, on the users evaluated under both.
-- uses: scored_lists
WITH users AS (
    SELECT method_name, adventurer_id, avg(list_precision) AS user_precision
    FROM scored_lists WHERE hits IS NOT NULL GROUP BY ALL
), differences AS (
    SELECT a.method_name AS method_a, b.method_name AS method_b, a.user_precision - b.user_precision AS diff
    FROM users a JOIN users b USING (adventurer_id)
    WHERE a.method_name < b.method_name
)
SELECT
    method_a, method_b, count(*) AS n_users,
    count(*) FILTER (round(diff, 9) > 0) AS wins_a, count(*) FILTER (round(diff, 9) < 0) AS wins_b,
    avg(diff) AS mean_diff, stddev_samp(diff) / sqrt(count(*)) AS std_error,
    n_users >= 30 AND round(abs(mean_diff), 9) > round(1.96 * std_error, 9) AS is_significant
FROM differences
GROUP BY method_a, method_b
