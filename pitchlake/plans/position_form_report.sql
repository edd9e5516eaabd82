-- Mean form per gameweek, position and whole unit of price.
WITH form AS (
    SELECT h.gameweek_id, p.position_id, h.value,
           avg(COALESCE(h.total_points, 0)) OVER (season ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS three,
           avg(COALESCE(h.total_points, 0)) OVER (season ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS five
    FROM stg_player_history h JOIN players p ON p.player_id = h.player_id
    WHERE h.gameweek_id IN (SELECT gameweek_id FROM gameweeks WHERE finished)
    WINDOW season AS (PARTITION BY h.player_id ORDER BY h.gameweek_id)
)
SELECT gameweek_id, position_id, CAST(floor(value) AS BIGINT) AS price_band, count(*) AS players,
       avg(three) AS avg_three_week_points, avg(five) AS avg_five_week_points,
       avg(CASE WHEN value > 0 THEN three / value END) AS three_week_points_per_unit
FROM form GROUP BY 1, 2, 3
