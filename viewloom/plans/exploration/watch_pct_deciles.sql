-- Watch shares in ten right-closed bins, over 0 to 1 and over the observed range.
-- uses: watch_fractions
WITH extremes AS (
    SELECT arg_min([p, q], p / q) AS low, arg_max([p, q], p / q) AS high FROM watch_fractions
), placed (scheme, part, whole) AS (
    SELECT 'fixed', p, q FROM watch_fractions
    UNION ALL
    SELECT 'observed', (p * low[2] - low[1] * q) * high[2], (high[1] * low[2] - low[1] * high[2]) * q
    FROM watch_fractions, extremes
)
SELECT
    scheme, bin_no::INT AS bin_no,
    count(*) FILTER (
        (10 * part > (bin_no - 1) * whole AND 10 * part <= bin_no * whole)
        OR (scheme = 'observed' AND part = 0 AND bin_no = 1)
    ) AS n,
    100 * n / count(*) AS share_pct
FROM placed, generate_series(1, 10) AS bins (bin_no)
GROUP BY scheme, bin_no
