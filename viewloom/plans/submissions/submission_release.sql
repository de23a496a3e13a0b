-- The verdicts on both entries, and the first valid one.
-- uses: entry_files as submission_files, validate_submissions
SELECT
    file_name AS entry_name, * EXCLUDE (file_name),
    is_valid AND row_number() OVER (ORDER BY is_valid DESC, file_name <> 'hybrid') = 1 AS is_chosen
FROM validate_submissions
