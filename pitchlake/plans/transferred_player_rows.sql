-- History rows played for a team other than the player's current one.
SELECT h.player_id, h.gameweek_id, h.fixture_id,
       CASE WHEN h.was_home THEN f.team_h ELSE f.team_a END AS played_for_team_id, p.team_id AS current_team_id
FROM stg_player_history h
JOIN fixtures f ON h.fixture_id = f.fixture_id AND h.gameweek_id = f.gameweek_id
JOIN players p ON h.player_id = p.player_id
WHERE (CASE WHEN h.was_home THEN f.team_h ELSE f.team_a END) <> p.team_id
