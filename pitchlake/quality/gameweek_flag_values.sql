-- Flag values other than true / false, compared as text.
WITH vals AS (
    SELECT 'gameweeks' AS table_name, 'is_current' AS column_name, CAST(is_current AS VARCHAR) AS value FROM gameweeks
    UNION ALL SELECT 'gameweeks', 'finished', CAST(finished AS VARCHAR) FROM gameweeks
    UNION ALL SELECT 'gameweeks', 'is_next', CAST(is_next AS VARCHAR) FROM gameweeks
    UNION ALL SELECT 'gameweeks', 'is_previous', CAST(is_previous AS VARCHAR) FROM gameweeks
    UNION ALL SELECT 'fixtures', 'finished', CAST(finished AS VARCHAR) FROM fixtures
)
SELECT table_name, column_name, value, count(*) AS rows
FROM vals
WHERE value IS NOT NULL AND value NOT IN ('true', 'false')
GROUP BY 1, 2, 3
