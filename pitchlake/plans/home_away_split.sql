-- Scoring and conceding per team at home and away.
WITH sides AS (
    SELECT team_h AS team_id, 'home' AS venue, team_h_score AS gf, team_a_score AS ga FROM fixtures
    WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL
    UNION ALL
    SELECT team_a, 'away', team_a_score, team_h_score FROM fixtures
    WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL
)
SELECT team_id, venue, count(*) AS matches, sum(gf) AS goals_for, sum(ga) AS goals_against,
       sum(gf) / count(*) AS avg_goals_for, sum(ga) / count(*) AS avg_goals_against
FROM sides GROUP BY team_id, venue
