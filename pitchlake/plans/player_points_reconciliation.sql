-- Reported season totals beside sums over per-match history.
WITH s AS (
    SELECT player_id, sum(total_points) AS hp, sum(minutes_played) AS hm, sum(goals_scored) AS hg
    FROM stg_player_history GROUP BY player_id
)
SELECT p.player_id, p.total_points AS reported_points, COALESCE(s.hp, 0) AS history_points,
       p.total_points - COALESCE(s.hp, 0) AS points_gap, p.minutes AS reported_minutes,
       COALESCE(s.hm, 0) AS history_minutes, p.goals_scored AS reported_goals, COALESCE(s.hg, 0) AS history_goals
FROM players p LEFT JOIN s ON p.player_id = s.player_id
