-- Players whose position or team id points to nothing.
SELECT player_id, 'position_id' AS column_name, position_id AS value
FROM players WHERE position_id IS NOT NULL AND position_id NOT IN (1, 2, 3, 4)
UNION ALL
SELECT player_id, 'team_id', team_id
FROM players p WHERE team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = p.team_id)
