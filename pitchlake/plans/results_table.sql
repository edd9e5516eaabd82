-- League table from finished fixtures beside the published points.
WITH sides AS (
    SELECT team_h AS team_id, team_h_score AS gf, team_a_score AS ga FROM fixtures
    WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL
    UNION ALL
    SELECT team_a, team_a_score, team_h_score FROM fixtures
    WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL
),
agg AS (
    SELECT team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
           count(*) FILTER (WHERE gf < ga) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against
    FROM sides GROUP BY team_id
),
known AS (SELECT team_id FROM teams UNION SELECT team_h FROM fixtures UNION SELECT team_a FROM fixtures)
SELECT k.team_id, COALESCE(played, 0) AS played, COALESCE(won, 0) AS won, COALESCE(drawn, 0) AS drawn,
       COALESCE(lost, 0) AS lost, COALESCE(goals_for, 0) AS goals_for, COALESCE(goals_against, 0) AS goals_against,
       COALESCE(goals_for, 0) - COALESCE(goals_against, 0) AS goal_difference,
       3 * COALESCE(won, 0) + COALESCE(drawn, 0) AS points, t.points AS published_points
FROM known k LEFT JOIN agg a ON k.team_id = a.team_id LEFT JOIN teams t ON k.team_id = t.team_id
