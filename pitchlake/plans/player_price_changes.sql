-- Price moves between consecutive history rows of each player.
SELECT player_id, gameweek_id, previous_value, value, value - previous_value AS change
FROM (
    SELECT player_id, gameweek_id, value,
           lag(value) OVER (PARTITION BY player_id ORDER BY gameweek_id NULLS LAST, fixture_id NULLS LAST) AS previous_value
    FROM stg_player_history
)
WHERE value IS NOT NULL AND previous_value IS NOT NULL AND value <> previous_value
