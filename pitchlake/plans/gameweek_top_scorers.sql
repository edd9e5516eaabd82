-- Ten highest-scoring players per gameweek, among players of the snapshot.
SELECT h.gameweek_id, row_number() OVER best AS rank, h.player_id, p.web_name, p.team_id, h.total_points
FROM stg_player_history h JOIN players p ON p.player_id = h.player_id
WINDOW best AS (PARTITION BY h.gameweek_id ORDER BY h.total_points DESC NULLS LAST, h.player_id)
QUALIFY rank <= 10
