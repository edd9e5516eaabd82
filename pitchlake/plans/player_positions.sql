-- Players with position names from the four known positions.
SELECT p.player_id, p.position_id, d.position_name
FROM players p
LEFT JOIN (VALUES (1, 'Goalkeeper'), (2, 'Defender'), (3, 'Midfielder'), (4, 'Forward')) d(position_id, position_name)
       ON p.position_id = d.position_id
