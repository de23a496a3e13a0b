-- Each user's three best items by the hybrid and by co-viewing, beside the three most popular.
-- uses: audience_weights, ranked_candidates
SELECT
    adventurer_id,
    coalesce(list(content_id ORDER BY rec_rank) FILTER (method_name = 'hybrid'), []) AS hybrid,
    coalesce(list(content_id ORDER BY rec_rank) FILTER (method_name = 'collaborative'), [])
        AS collaborative,
    (SELECT list(content_id ORDER BY popularity DESC, content_id)[1:3]
     FROM (SELECT DISTINCT content_id, popularity FROM audience_weights)) AS popular
FROM (SELECT DISTINCT adventurer_id FROM audience_weights)
LEFT JOIN (SELECT * FROM ranked_candidates WHERE rec_rank <= 3) USING (adventurer_id)
GROUP BY adventurer_id
