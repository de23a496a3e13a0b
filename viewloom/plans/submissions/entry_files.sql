-- The main and the backup entry as the text of CSV files.
-- uses: submission_hybrid, submission_collaborative
SELECT
    file_name,
    concat('adventurer_id,rec1,rec2,rec3', chr(10), string_agg(line, chr(10))) AS body
FROM (VALUES ('hybrid'), ('collaborative')) AS names (file_name)
LEFT JOIN (
    SELECT file_name, concat(adventurer_id, ',', rec1, ',', rec2, ',', rec3) AS line
    FROM (
        SELECT 'hybrid' AS file_name, * FROM submission_hybrid
        UNION ALL BY NAME SELECT 'collaborative' AS file_name, * FROM submission_collaborative
    )
) USING (file_name)
GROUP BY file_name
