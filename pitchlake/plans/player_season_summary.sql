-- Season totals and points per 90 minutes per player.
SELECT player_id, count(*) AS gameweeks, count(*) FILTER (WHERE minutes_played > 0) AS appearances,
       sum(minutes_played) AS minutes, sum(total_points) AS points, sum(goals_scored) AS goals,
       sum(assists) AS assists, sum(expected_goals) AS expected_goals,
       CASE WHEN sum(minutes_played) > 0 THEN sum(total_points) * 90.0 / sum(minutes_played) END AS points_per_90
FROM stg_player_history
GROUP BY player_id
