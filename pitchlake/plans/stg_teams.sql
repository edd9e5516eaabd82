-- Team snapshot with standings and strengths.
SELECT team_id, name AS team_name, short_name, points AS team_points, form AS team_form,
       position AS team_position, strength AS team_strength, strength_attack_away, strength_defence_away,
       strength_attack_home, strength_defence_home, strength_overall_away, strength_overall_home,
       ingestion_timestamp AS ingestion_at
FROM teams
