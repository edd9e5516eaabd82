-- Repeated non-NULL values of the declared raw keys.
WITH counts AS (
    SELECT 'fixtures' AS table_name, 'fixture_id' AS column_name,
           (SELECT count(*) FROM (SELECT fixture_id FROM fixtures WHERE fixture_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'gameweeks', 'gameweek_id',
           (SELECT count(*) FROM (SELECT gameweek_id FROM gameweeks WHERE gameweek_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'players', 'player_id',
           (SELECT count(*) FROM (SELECT player_id FROM players WHERE player_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'teams', 'team_id',
           (SELECT count(*) FROM (SELECT team_id FROM teams WHERE team_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT table_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
