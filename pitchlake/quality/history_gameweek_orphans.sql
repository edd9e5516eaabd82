-- History gameweeks missing from the calendar.
SELECT gameweek_id, count(*) AS rows
FROM stg_player_history h
WHERE gameweek_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gameweeks g WHERE g.gameweek_id = h.gameweek_id)
GROUP BY gameweek_id
