-- How often each method's items are in their user's language and favourite genre.
-- uses: list_slots
SELECT
    method_name, count(content_id) AS n_recs,
    count(language_code = primary_language) AS n_language_known,
    100 * avg((language_code = primary_language)::INT) AS language_match_pct,
    count(genre_id = favorite_genre) AS n_genre_known,
    100 * avg((genre_id = favorite_genre)::INT) AS genre_match_pct
FROM list_slots
LEFT JOIN content_metadata USING (content_id)
LEFT JOIN adventurer_metadata USING (adventurer_id)
GROUP BY method_name
