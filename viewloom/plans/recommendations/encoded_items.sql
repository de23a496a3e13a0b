-- Every item under the mean, deviation and codes of those released by the cutoff.
-- uses: release_days
SELECT *, sqrt(duration * duration + (genre IS NOT NULL)::INT + (language IS NOT NULL)::INT) AS length
FROM (
    SELECT
        content_id, language_code, is_old,
        coalesce(
            (minutes - avg(minutes) FILTER (is_old) OVER ())
                / nullif(stddev_pop(minutes) FILTER (is_old) OVER (), 0),
            0
        ) AS duration,
        if(bool_or(is_old) OVER (PARTITION BY genre_id), genre_id, NULL) AS genre,
        if(bool_or(is_old) OVER (PARTITION BY language_code), language_code, NULL) AS language
    FROM (SELECT *, release_day <= 2456424 AS is_old FROM content_metadata NATURAL JOIN release_days)
)
