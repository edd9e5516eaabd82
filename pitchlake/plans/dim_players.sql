-- Player dimension.
SELECT player_id, position_id, team_id, first_name, second_name, web_name, now_cost AS current_value
FROM stg_players
