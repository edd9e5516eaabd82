-- Goals and assists against expected values over matches played.
SELECT player_id, sum(goals_scored) AS goals, sum(expected_goals) AS xg,
       sum(goals_scored) - sum(expected_goals) AS goal_delta,
       sum(assists) AS assists, sum(expected_assists) AS xa, sum(assists) - sum(expected_assists) AS assist_delta
FROM stg_player_history
WHERE minutes_played > 0
GROUP BY player_id
