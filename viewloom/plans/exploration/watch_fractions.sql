-- Every non-null watch share as an exact fraction p/q.
-- uses: watched_views
SELECT
    least(greatest(seconds_viewed, 0), minutes::HUGEINT * 60) AS p, minutes::HUGEINT * 60 AS q
FROM watched_views
WHERE watch_pct IS NOT NULL
