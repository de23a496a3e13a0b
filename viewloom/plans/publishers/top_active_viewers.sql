-- The nine active subscribers who viewed most items of the broadest publisher.
-- uses: broadest_subscribers
SELECT *, row_number() OVER (ORDER BY n_items DESC, adventurer_id)::INT AS user_rank
FROM (
    SELECT adventurer_id, publisher_id, count(DISTINCT content_id) AS n_items
    FROM content_views JOIN broadest_subscribers USING (adventurer_id, publisher_id)
    GROUP BY adventurer_id, publisher_id
)
QUALIFY user_rank <= 9
