-- Blank and double gameweeks per team, plus fixtures without a gameweek.
WITH sides AS (
    SELECT team_h AS team_id, gameweek_id FROM fixtures UNION ALL SELECT team_a, gameweek_id FROM fixtures
),
slots AS (
    SELECT t.team_id, g.gameweek_id, (SELECT count(*) FROM sides s WHERE s.team_id = t.team_id
                                      AND s.gameweek_id = g.gameweek_id) AS fixtures
    FROM teams t, gameweeks g
)
SELECT team_id, gameweek_id, fixtures FROM slots WHERE fixtures <> 1
UNION ALL
SELECT team_id, NULL, count(*) FROM sides
WHERE gameweek_id IS NULL AND team_id IN (SELECT team_id FROM teams)
GROUP BY team_id
