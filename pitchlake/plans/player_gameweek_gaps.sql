-- Finished gameweeks missing inside each player's history span.
WITH spans AS (SELECT player_id, min(gameweek_id) AS lo, max(gameweek_id) AS hi FROM stg_player_history GROUP BY 1)
SELECT s.player_id, g.gameweek_id
FROM spans s JOIN gameweeks g ON g.finished AND g.gameweek_id > s.lo AND g.gameweek_id < s.hi
WHERE NOT EXISTS (SELECT 1 FROM stg_player_history h WHERE h.player_id = s.player_id AND h.gameweek_id = g.gameweek_id)
