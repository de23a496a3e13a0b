WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(starts) AS start,
           unnest([array_to_string(words[place:place + width - 1], ' ') FOR place IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM worded, widths)
    WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.start, found.start + found.width)) AS place
    FROM windows found JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT found.is_item
), overlap AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN overlap USING (id)
WHERE NOT is_item
