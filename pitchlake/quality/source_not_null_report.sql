-- NULL counts of the declared not-null raw columns.
WITH counts AS (
    SELECT 'fixtures' AS table_name, 'fixture_id' AS column_name, count(*) FILTER (WHERE fixture_id IS NULL) AS failures FROM fixtures
    UNION ALL SELECT 'fixtures', 'gameweek_id', count(*) FILTER (WHERE gameweek_id IS NULL) FROM fixtures
    UNION ALL SELECT 'gameweeks', 'gameweek_id', count(*) FILTER (WHERE gameweek_id IS NULL) FROM gameweeks
    UNION ALL SELECT 'players', 'player_id', count(*) FILTER (WHERE player_id IS NULL) FROM players
    UNION ALL SELECT 'players', 'position_id', count(*) FILTER (WHERE position_id IS NULL) FROM players
    UNION ALL SELECT 'players', 'team_id', count(*) FILTER (WHERE team_id IS NULL) FROM players
    UNION ALL SELECT 'teams', 'team_id', count(*) FILTER (WHERE team_id IS NULL) FROM teams
)
SELECT table_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
