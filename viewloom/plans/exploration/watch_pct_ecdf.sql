-- The cumulative distribution of watch share.
-- uses: watched_views
SELECT
    row_number() OVER (ORDER BY watch_pct) AS value_no, watch_pct, n,
    sum(n) OVER (ORDER BY watch_pct)::BIGINT AS n_at_most,
    sum(n) OVER (ORDER BY watch_pct) / sum(n) OVER () AS cumulative_share
FROM (SELECT watch_pct, count(*) AS n FROM watched_views WHERE watch_pct IS NOT NULL GROUP BY 1)
