-- Methods ranked by a precision that credits items similar to liked ones.
-- uses: list_slots, audience_views, audience_likes
WITH units AS (
    SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY content_id)) AS u
    FROM (SELECT adventurer_id, content_id, count(*) AS n FROM audience_views GROUP BY 1, 2)
), similar_items AS (
    SELECT a.content_id, b.content_id AS liked_id, sum(a.u * b.u) AS similarity
    FROM units a JOIN units b USING (adventurer_id)
    GROUP BY 1, 2 HAVING round(similarity, 9) >= 0.3
), credits AS (
    SELECT adventurer_id, content_id, max(similarity) AS credit
    FROM (SELECT adventurer_id, unnest(likes) AS liked_id FROM audience_likes)
    JOIN similar_items USING (liked_id)
    GROUP BY adventurer_id, content_id
), slots AS (
    SELECT *, coalesce(list_contains(likes, content_id), false) AS is_liked
    FROM list_slots
    LEFT JOIN audience_likes USING (adventurer_id)
    LEFT JOIN credits USING (adventurer_id, content_id)
)
SELECT
    *, row_number() OVER (ORDER BY round(similar_precision, 9) DESC, method_name)::INT AS method_rank
FROM (
    SELECT
        method_name, count(likes) // 2 AS n_evaluated,
        coalesce(count(*) FILTER (is_liked) / nullif(count(likes), 0), 0) AS exact_precision,
        coalesce(sum(if(is_liked, 1, credit)) / nullif(count(likes), 0), 0) AS similar_precision
    FROM slots GROUP BY method_name
)
