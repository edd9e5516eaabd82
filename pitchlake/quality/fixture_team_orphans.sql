-- Fixture sides naming an unknown team.
WITH sides AS (
    SELECT fixture_id, 'home' AS side, team_h AS team_id FROM fixtures
    UNION ALL SELECT fixture_id, 'away', team_a FROM fixtures
)
SELECT fixture_id, side, team_id FROM sides s
WHERE team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = s.team_id)
