-- Players with a negative price in units.
SELECT player_id, now_cost FROM stg_players WHERE now_cost < 0
