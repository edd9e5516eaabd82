-- Every version of each player's gameweek record with its validity period.
WITH shown AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, gameweek_id, ingestion_at
                                 ORDER BY kickoff_at DESC NULLS LAST, fixture_id DESC NULLS LAST, bonus DESC NULLS LAST) AS place,
           md5(concat_ws('|', COALESCE(CAST(fixture_id AS VARCHAR), '-'), COALESCE(CAST(opponent_team_id AS VARCHAR), '-'), COALESCE(CAST(total_points AS VARCHAR), '-'), COALESCE(CAST(was_home AS VARCHAR), '-'), COALESCE(CAST(kickoff_at AS VARCHAR), '-'), COALESCE(CAST(team_h_score AS VARCHAR), '-'), COALESCE(CAST(team_a_score AS VARCHAR), '-'), COALESCE(CAST(minutes_played AS VARCHAR), '-'), COALESCE(CAST(goals_scored AS VARCHAR), '-'), COALESCE(CAST(assists AS VARCHAR), '-'), COALESCE(CAST(clean_sheets AS VARCHAR), '-'), COALESCE(CAST(goals_conceded AS VARCHAR), '-'), COALESCE(CAST(own_goals AS VARCHAR), '-'), COALESCE(CAST(penalties_saved AS VARCHAR), '-'), COALESCE(CAST(penalties_missed AS VARCHAR), '-'), COALESCE(CAST(yellow_cards AS VARCHAR), '-'), COALESCE(CAST(red_cards AS VARCHAR), '-'), COALESCE(CAST(saves AS VARCHAR), '-'), COALESCE(CAST(bonus AS VARCHAR), '-'), COALESCE(CAST(bps AS VARCHAR), '-'), COALESCE(CAST(influence AS VARCHAR), '-'), COALESCE(CAST(creativity AS VARCHAR), '-'), COALESCE(CAST(threat AS VARCHAR), '-'), COALESCE(CAST(ict_index AS VARCHAR), '-'), COALESCE(CAST(transfers_in AS VARCHAR), '-'), COALESCE(CAST(transfers_out AS VARCHAR), '-'), COALESCE(CAST(transfers_balance AS VARCHAR), '-'), COALESCE(CAST(selected AS VARCHAR), '-'), COALESCE(CAST(expected_goals AS VARCHAR), '-'), COALESCE(CAST(expected_assists AS VARCHAR), '-'), COALESCE(CAST(expected_goal_involvements AS VARCHAR), '-'), COALESCE(CAST(expected_goals_conceded AS VARCHAR), '-'), COALESCE(CAST(value AS VARCHAR), '-'))) AS shown_values
    FROM history_elements_all WHERE ingestion_at IS NOT NULL
), compared AS (
    SELECT *, lag(shown_values) OVER (PARTITION BY player_id, gameweek_id ORDER BY ingestion_at) AS earlier
    FROM shown WHERE place = 1
)
SELECT player_id, gameweek_id,
       fixture_id, opponent_team_id, total_points, was_home, kickoff_at, team_h_score, team_a_score,
       minutes_played, goals_scored, assists, clean_sheets, goals_conceded, own_goals,
       penalties_saved, penalties_missed, yellow_cards, red_cards, saves, bonus, bps, influence,
       creativity, threat, ict_index, transfers_in, transfers_out, transfers_balance, selected,
       expected_goals, expected_assists, expected_goal_involvements, expected_goals_conceded, value,
       ingestion_at AS valid_from,
       lead(ingestion_at) OVER (PARTITION BY player_id, gameweek_id ORDER BY ingestion_at) AS valid_to
FROM compared WHERE earlier IS DISTINCT FROM shown_values
