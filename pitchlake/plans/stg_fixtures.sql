-- Fixtures renamed to home / away terms.
SELECT fixture_id, gameweek_id, kickoff_time AS kickoff_at, team_h AS home_team_id, team_a AS away_team_id,
       team_h_score AS home_team_score, team_a_score AS away_team_score, finished AS is_finished
FROM fixtures
