-- For a table `pairs` of distinct model, user and item: the cosine of every two items of a model
-- that share a user, ranked from the first item's side.
WITH sizes AS (SELECT *, count(*) OVER (PARTITION BY model, content_id) AS n_users FROM pairs)
SELECT *, row_number() OVER (
    PARTITION BY model, content_id ORDER BY round(similarity, 9) DESC, neighbor_id
)::INT AS neighbor_rank
FROM (
    SELECT
        model, a.content_id, b.content_id AS neighbor_id, count(*) AS common_users,
        count(*) / sqrt(a.n_users * b.n_users) AS similarity
    FROM sizes a JOIN sizes b USING (model, adventurer_id)
    WHERE a.content_id <> b.content_id
    GROUP BY model, a.content_id, b.content_id, a.n_users, b.n_users
)
