-- The population stability index of each feature and score day, in bins cut at the training day's deciles.
-- uses: monthly_features
WITH cells AS (
    UNPIVOT (
        SELECT cutoff_day, COLUMNS(* EXCLUDE (cutoff_day, adventurer_id, publisher_id))::DOUBLE
        FROM monthly_features
    ) ON COLUMNS(* EXCLUDE (cutoff_day)) INTO NAME feature_name VALUE amount
), placed AS (
    SELECT
        feature_name, amount,
        count(*) OVER (PARTITION BY feature_name ORDER BY amount) AS n_through,
        count(*) OVER (PARTITION BY feature_name) AS n_all
    FROM cells WHERE cutoff_day = 2456424
), deciles AS (
    SELECT feature_name, list(edge) AS edges FROM (
        SELECT feature_name, tenth, min(amount) AS edge
        FROM placed JOIN range(1, 10) AS tenths(tenth) ON 10 * n_through >= tenth * n_all
        GROUP BY ALL
    ) GROUP BY ALL
), bins AS (
    SELECT
        score_day, feature_name, len(list_filter(edges, lambda edge: edge < amount)) AS bin_no,
        count(*) FILTER (cutoff_day = score_day) AS n_now,
        count(*) FILTER (cutoff_day <> score_day) AS n_before
    FROM cells
    LEFT JOIN deciles USING (feature_name)
    JOIN range(2456448, 2456497, 24) AS days(score_day) ON cutoff_day IN (2456424, score_day)
    GROUP BY 1, 2, 3
), shares AS (
    SELECT
        *,
        sum(n_now) OVER all_bins AS n_rows, sum(n_before) OVER all_bins AS n_baseline,
        greatest(n_now, 0.5::DOUBLE) / nullif(n_rows, 0) AS share_now,
        greatest(n_before, 0.5::DOUBLE) / nullif(n_baseline, 0) AS share_before
    FROM bins
    WINDOW all_bins AS (PARTITION BY score_day, feature_name)
)
SELECT
    score_day, feature_name, n_rows::BIGINT AS n_rows, n_baseline::BIGINT AS n_baseline,
    sum(abs(n_now / n_rows - n_before / nullif(n_baseline, 0))) / 2 AS moved_share,
    sum((share_now - share_before) * ln(share_now / share_before)) AS psi,
    CASE WHEN psi >= 0.25 THEN 'major' WHEN psi >= 0.1 THEN 'moderate' WHEN psi < 0.1 THEN 'stable' END
        AS drift
FROM shares
WHERE n_rows > 0
GROUP BY score_day, feature_name, n_rows, n_baseline
