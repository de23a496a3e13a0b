-- The flaws and the variety of each handed-in file.
WITH files AS (
    SELECT
        file_name,
        [line FOR line IN regexp_split_to_array(coalesce(body, ''), '\r?\n') IF line <> ''] AS lines
    FROM submission_files
), fields AS (
    SELECT file_name, line_no, field_no, nullif(string_split(line, ',')[field_no], '') AS id
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files),
        generate_series(1, 4) AS numbers (field_no)
    WHERE line_no > 1
), marked AS (
    SELECT
        *, field_no = 1 AS is_user,
        count(id) OVER (PARTITION BY file_name, line_no, field_no = 1, id) > 1 AS is_repeat,
        id IN (SELECT adventurer_id FROM adventurer_metadata) AS is_known_user,
        id IN (SELECT content_id FROM content_metadata) AS is_known_item,
        id IN (SELECT content_id FROM content_views GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3)
            AS is_popular
    FROM fields
)
SELECT
    file_name,
    coalesce(lines[1] = 'adventurer_id,rec1,rec2,rec3', false) AS columns_ok,
    count(DISTINCT line_no) AS n_rows,
    count(line_no) - count(id) AS missing_values,
    count(id) FILTER (is_user) - count(DISTINCT id) FILTER (is_user) AS duplicate_users,
    count(DISTINCT id) FILTER (is_user AND NOT is_known_user) AS unknown_users,
    count(DISTINCT id) FILTER (NOT is_user AND NOT is_known_item) AS unknown_items,
    count(DISTINCT line_no) FILTER (is_repeat) AS rows_with_repeats,
    count(DISTINCT id) FILTER (NOT is_user) AS unique_items,
    count(id) FILTER (NOT is_user AND is_popular) AS popular_uses,
    columns_ok AND n_rows = 30
        AND missing_values + duplicate_users + unknown_users + unknown_items = 0 AS is_valid
FROM files LEFT JOIN marked USING (file_name)
GROUP BY file_name, lines[1]
