-- Matches without a gameweek.
SELECT fixture_id, team_h AS home_team_id, team_a AS away_team_id, kickoff_time AS kickoff_at, finished AS is_finished
FROM fixtures WHERE gameweek_id IS NULL
