-- Each fixture from both sides.
SELECT fixture_id, gameweek_id, team_h AS team_id, team_a AS opponent_team_id, TRUE AS was_home,
       team_h_score AS team_score, team_a_score AS opponent_score, finished AS is_finished
FROM fixtures
UNION ALL
SELECT fixture_id, gameweek_id, team_a, team_h, FALSE, team_a_score, team_h_score, finished
FROM fixtures
