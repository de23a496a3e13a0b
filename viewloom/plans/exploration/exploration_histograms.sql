-- Equal-width histograms of seven measures, with bins decided on exact fractions.
-- uses: watch_fractions
WITH measured (measure, bins, p, q) AS (
    SELECT 'watch_pct', 50, p, q FROM watch_fractions
    UNION ALL SELECT 'watch_pct_fine', 100, p, q FROM watch_fractions
    UNION ALL SELECT 'views_per_user', 50, count(*), 1 FROM content_views GROUP BY adventurer_id
    UNION ALL SELECT 'items_per_user', 50, count(DISTINCT content_id), 1 FROM content_views
        GROUP BY adventurer_id
    UNION ALL SELECT 'views_per_item', 50, count(*), 1 FROM content_views GROUP BY content_id
    UNION ALL SELECT 'minutes', 50, minutes, 1 FROM content_metadata WHERE minutes IS NOT NULL
    UNION ALL SELECT 'age', 40, age, 1 FROM adventurer_metadata WHERE age IS NOT NULL
), extremes AS (
    SELECT
        measure, bins, (min(p / q) = max(p / q))::INT AS widen,
        arg_min([p, q], p / q) AS low, arg_max([p, q], p / q) AS high
    FROM measured GROUP BY measure, bins
), ranges AS (
    SELECT
        measure, bins,
        2 * low[1] - widen * low[2] AS a, 2 * low[2] AS b,
        2 * high[1] + widen * high[2] AS c, 2 * high[2] AS d
    FROM extremes
), counts AS (
    SELECT
        measure, least(bins * (p * b - a * q) * d // ((c * b - a * d) * q) + 1, bins)::INT AS bin_no,
        count(*) AS n
    FROM measured JOIN ranges USING (measure, bins) GROUP BY 1, 2
)
SELECT
    measure, bin_no,
    a / b + (c / d - a / b) * (bin_no - 1) / bins AS lower_edge,
    a / b + (c / d - a / b) * bin_no / bins AS upper_edge,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin_no FROM ranges)
LEFT JOIN counts USING (measure, bin_no)
