-- Merging any batch into the history equals building the history from all rows.
SELECT * FROM stg_player_history
