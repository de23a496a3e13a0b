-- Confusion counts, F1 and areas when the first tenths of each ragged list are predicted.
-- uses: ranking_lines_parsed, arrival_split
WITH outcomes AS (
    SELECT adventurer_id, content_id, coalesce(watch_pct >= 0.5, false) AS positive
    FROM arrival_split WHERE is_test
    QUALIFY row_number() OVER (PARTITION BY adventurer_id, content_id ORDER BY view_id) = 1
), cases AS (
    SELECT tenths, positive, coalesce(rec_rank <= lists.list_length * tenths // 10, false) AS predicted
    FROM (SELECT DISTINCT line_id, adventurer_id, list_length FROM ranking_lines_parsed) lists
    JOIN outcomes USING (adventurer_id)
    LEFT JOIN ranking_lines_parsed USING (line_id, content_id),
        generate_series(1, 9) AS steps (tenths)
), counts AS (
    SELECT
        tenths,
        count(*) FILTER (predicted AND positive) AS tp,
        count(*) FILTER (predicted AND NOT positive) AS fp,
        count(*) FILTER (NOT predicted AND positive) AS fn,
        count(*) FILTER (NOT predicted AND NOT positive) AS tn,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
        CASE WHEN tp + fn > 0 AND fp + tn > 0 THEN tp / (tp + fn) END AS recall,
        avg(positive::INT) AS share
    FROM generate_series(1, 9) AS steps (tenths) LEFT JOIN cases USING (tenths)
    GROUP BY tenths
)
SELECT
    tenths::INT AS tenths, tp, fp, fn, tn, f1, (recall + tn / nullif(fp + tn, 0)) / 2 AS roc_auc,
    CASE WHEN recall IS NULL THEN NULL WHEN tp + fp = 0 THEN (1 + share) / 2
        ELSE recall * (1 + tp / (tp + fp)) / 2 + (1 - recall) * (tp / (tp + fp) + share) / 2
    END AS pr_auc,
    row_number() OVER (ORDER BY f1 DESC, tenths) = 1 AS is_best
FROM counts
