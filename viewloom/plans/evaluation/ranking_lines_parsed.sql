-- One row per ragged line and distinct item.
WITH fields AS (
    SELECT line_id, parts[1] AS adventurer_id, unnest(parts) AS id, generate_subscripts(parts, 1) AS place
    FROM (SELECT line_id, string_split(line_text, ',') AS parts FROM ranking_lines)
)
SELECT
    line_id, row_number() OVER (PARTITION BY line_id ORDER BY min(place))::INT AS rec_rank,
    adventurer_id, id AS content_id, count(*) OVER (PARTITION BY line_id)::INT AS list_length
FROM fields
WHERE place > 1 AND id <> '' AND adventurer_id NOT IN ('', 'adventurer_id')
GROUP BY line_id, adventurer_id, id
