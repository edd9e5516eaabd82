-- Fixtures with home and away team names.
SELECT f.fixture_id, f.gameweek_id, f.kickoff_at, h.team_name AS home_team_name, f.home_team_id,
       a.team_name AS away_team_name, f.away_team_id, f.home_team_score, f.away_team_score, f.is_finished
FROM stg_fixtures f
LEFT JOIN dim_teams h ON f.home_team_id = h.team_id
LEFT JOIN dim_teams a ON f.away_team_id = a.team_id
