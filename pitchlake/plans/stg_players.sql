-- Player snapshot: price in units, unknown odds as 0, status decoded.
SELECT player_id, position_id, team_id, first_name, second_name, web_name,
       CAST(now_cost AS DOUBLE) / 10 AS now_cost, minutes AS total_minutes, goals_scored, goals_conceded,
       assists, clean_sheets, bonus, COALESCE(chance_of_playing_next_round, 0) AS next_gameweek_odds,
       total_points, form, selected_by_percent,
       CASE status WHEN 'a' THEN 'Available' WHEN 'u' THEN 'Unavailable' WHEN 's' THEN 'Suspended'
                   WHEN 'i' THEN 'Injured' WHEN 'd' THEN 'Doubtful' WHEN 'n' THEN 'Not playing'
                   ELSE status END AS status,
       gameweek_fetched AS current_gameweek, ingestion_timestamp AS ingestion_at
FROM players
