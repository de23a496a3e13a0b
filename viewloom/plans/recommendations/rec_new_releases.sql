-- Each user's two unseen new items of their language that are most like the old items they watched.
-- uses: watched_views, encoded_items
SELECT
    adventurer_id,
    row_number() OVER (PARTITION BY adventurer_id ORDER BY round(score, 9) DESC, content_id)::INT AS rec_rank,
    content_id, score
FROM (
    SELECT adventurer_id, b.content_id, sum(weight * coalesce(
        (a.duration * b.duration + (a.genre = b.genre IS TRUE)::INT + (a.language = b.language IS TRUE)::INT)
            / nullif(a.length * b.length, 0),
        0
    )) AS score
    FROM (
        SELECT adventurer_id, content_id, max(watch_pct) AS weight
        FROM watched_views WHERE day_number <= 2456424 AND minutes > 0
        GROUP BY ALL HAVING weight >= 0.05 OR max(seconds_viewed) >= 30
    )
    JOIN encoded_items a USING (content_id)
    JOIN adventurer_metadata USING (adventurer_id)
    JOIN encoded_items b ON b.language_code = primary_language
    WHERE a.is_old AND NOT b.is_old
    GROUP BY ALL
)
ANTI JOIN (FROM watched_views WHERE day_number <= 2456424) USING (adventurer_id, content_id)
QUALIFY rec_rank <= 2
