-- Features of the audience's items, scaled over those items alone.
-- uses: audience_items as content_metadata, item_features, item_tfidf
SELECT *, false AS is_term FROM item_features
UNION ALL
SELECT content_id, term, weight, true FROM item_tfidf
