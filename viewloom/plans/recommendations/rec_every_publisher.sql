-- Two items per active subscription from that publisher's own item neighbours.
-- uses: clean_views, subscription_status, subscriber_pairs as pairs, neighbour_scores
SELECT
    publisher_id, adventurer_id,
    row_number() OVER (
        PARTITION BY publisher_id, adventurer_id ORDER BY round(score, 9) DESC, content_id
    )::INT AS rec_rank,
    content_id, score
FROM (SELECT *, model AS publisher_id FROM neighbour_scores)
JOIN subscription_status USING (adventurer_id, publisher_id)
ANTI JOIN clean_views USING (adventurer_id, content_id)
WHERE is_active AND score > 0
QUALIFY rec_rank <= 2
