-- The published history view holds the staged history.
SELECT * FROM stg_player_history
