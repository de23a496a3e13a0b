-- Each known user's clean views by genre, and their top genre against the declared one.
-- uses: clean_views
SELECT
    adventurer_id, n[1] AS n_bard, n[2] AS n_cubs, n[3] AS n_duel, n[4] AS n_grim, n[5] AS n_jest,
    n[6] AS n_lore, n[7] AS n_saga, n[8] AS n_stew, n[9] AS n_trek,
    (len(genres) - list_sum(n))::BIGINT AS n_other,
    codes[list_position(n, greatest(list_max(n), 1))] AS top_genre,
    top_genre = favorite_genre AS matches_favorite
FROM (
    SELECT
        *, ['BARD', 'CUBS', 'DUEL', 'GRIM', 'JEST', 'LORE', 'SAGA', 'STEW', 'TREK'] AS codes,
        [len([genre FOR genre IN genres IF genre = code]) FOR code IN codes] AS n
    FROM (
        SELECT
            adventurer_id, favorite_genre, coalesce(list(genre_id) FILTER (view_id IS NOT NULL), []) AS genres
        FROM adventurer_metadata
        LEFT JOIN clean_views USING (adventurer_id)
        LEFT JOIN content_metadata USING (content_id)
        GROUP BY ALL
    )
)
