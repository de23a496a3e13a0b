-- Unit-length TF-IDF weights of the 100 leading words and word pairs.
WITH words AS (
    SELECT content_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (
        SELECT
            content_id,
            regexp_extract_all(lower(concat(title, ' ', description)), '[\pL\pN_]{2,}') AS found
        FROM content_metadata
    )
), tokens AS (
    SELECT * FROM words WHERE word NOT IN (SELECT word FROM stop_words)
), counts AS (
    SELECT content_id, term, count(*) AS term_count
    FROM (
        SELECT content_id, word AS term FROM tokens
        UNION ALL
        SELECT content_id, word || ' ' || lead(word) OVER (PARTITION BY content_id ORDER BY place)
        FROM tokens
    )
    WHERE term IS NOT NULL
    GROUP BY content_id, term
), vocabulary AS (
    SELECT term, 1 + ln((1 + n_items) / (1 + count(*))) AS idf
    FROM counts, (SELECT count(*) AS n_items FROM content_metadata)
    GROUP BY term, n_items
    HAVING count(*) BETWEEN 2 AND 0.8 * n_items
    ORDER BY sum(term_count) DESC, term
    LIMIT 100
)
SELECT
    content_id, term, term_count,
    term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY content_id)) AS weight
FROM counts JOIN vocabulary USING (term)
