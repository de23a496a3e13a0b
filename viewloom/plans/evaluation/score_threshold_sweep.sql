-- Confusion counts, accuracy and F1 of the held-out item scores at each tenth.
-- uses: heldout_item_scores
SELECT *, row_number() OVER (ORDER BY f1 DESC, tenths) = 1 AS is_best
FROM (
    SELECT
        tenths::INT AS tenths,
        count(*) FILTER (predicted AND label = 1) AS tp,
        count(*) FILTER (predicted AND label = 0) AS fp,
        count(*) FILTER (NOT predicted AND label = 1) AS fn,
        count(*) FILTER (NOT predicted AND label = 0) AS tn,
        (tp + tn) / nullif(count(label), 0) AS accuracy,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM (
        SELECT *, round(score, 9) >= tenths / 10 AS predicted
        FROM generate_series(0, 10) AS steps (tenths) LEFT JOIN heldout_item_scores ON true
    )
    GROUP BY tenths
)
