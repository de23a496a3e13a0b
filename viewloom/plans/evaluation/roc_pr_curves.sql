-- The ROC and precision-recall curves of the held-out item scores, with their areas.
-- uses: heldout_item_scores
WITH points AS (
    SELECT
        row_number() OVER falling AS point_no, threshold,
        sum(positives) OVER falling::BIGINT AS tp, sum(negatives) OVER falling::BIGINT AS fp,
        sum(positives) OVER falling / nullif(sum(positives) OVER (), 0) AS tpr,
        sum(negatives) OVER falling / nullif(sum(negatives) OVER (), 0) AS fpr
    FROM (
        SELECT round(score, 9) AS threshold, sum(label) AS positives, sum(1 - label) AS negatives
        FROM heldout_item_scores GROUP BY 1
    )
    WINDOW falling AS (ORDER BY threshold DESC)
), steps AS (
    SELECT
        *,
        (fpr - lag(fpr, 1, 0) OVER onward) * (tpr + lag(tpr, 1, 0) OVER onward) / 2 AS roc_step,
        (tpr - lag(tpr, 1, 0) OVER onward) * (ppv + lag(ppv, 1, 1) OVER onward) / 2 AS pr_step
    FROM (SELECT *, tp / (tp + fp) AS ppv FROM points WHERE tpr IS NOT NULL AND fpr IS NOT NULL)
    WINDOW onward AS (ORDER BY point_no)
)
SELECT * EXCLUDE (roc_step, pr_step), sum(roc_step) OVER () AS roc_auc, sum(pr_step) OVER () AS pr_auc
FROM steps
