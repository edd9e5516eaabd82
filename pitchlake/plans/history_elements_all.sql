-- Every history element of every payload, typed; no deduplication.
WITH elements AS (
    SELECT id AS payload_id, ingestion_timestamp AS ingestion_at,
           unnest(CAST(json_extract(data, '$.history') AS JSON[])) AS e
    FROM raw_element_summary
)
SELECT payload_id,
       CAST(e->>'element' AS BIGINT) AS player_id,
       CAST(e->>'round' AS BIGINT) AS gameweek_id,
       CAST(e->>'fixture' AS BIGINT) AS fixture_id,
       CAST(e->>'opponent_team' AS BIGINT) AS opponent_team_id,
       CAST(e->>'total_points' AS BIGINT) AS total_points,
       CAST(e->>'was_home' AS BOOLEAN) AS was_home,
       CAST(e->>'kickoff_time' AS TIMESTAMP) AS kickoff_at,
       CAST(e->>'team_h_score' AS BIGINT) AS team_h_score,
       CAST(e->>'team_a_score' AS BIGINT) AS team_a_score,
       CAST(e->>'minutes' AS BIGINT) AS minutes_played,
       CAST(e->>'goals_scored' AS BIGINT) AS goals_scored,
       CAST(e->>'assists' AS BIGINT) AS assists,
       CAST(e->>'clean_sheets' AS BIGINT) AS clean_sheets,
       CAST(e->>'goals_conceded' AS BIGINT) AS goals_conceded,
       CAST(e->>'own_goals' AS BIGINT) AS own_goals,
       CAST(e->>'penalties_saved' AS BIGINT) AS penalties_saved,
       CAST(e->>'penalties_missed' AS BIGINT) AS penalties_missed,
       CAST(e->>'yellow_cards' AS BIGINT) AS yellow_cards,
       CAST(e->>'red_cards' AS BIGINT) AS red_cards,
       CAST(e->>'saves' AS BIGINT) AS saves,
       CAST(e->>'bonus' AS BIGINT) AS bonus,
       CAST(e->>'bps' AS BIGINT) AS bps,
       CAST(e->>'influence' AS DOUBLE) AS influence,
       CAST(e->>'creativity' AS DOUBLE) AS creativity,
       CAST(e->>'threat' AS DOUBLE) AS threat,
       CAST(e->>'ict_index' AS DOUBLE) AS ict_index,
       CAST(e->>'transfers_in' AS BIGINT) AS transfers_in,
       CAST(e->>'transfers_out' AS BIGINT) AS transfers_out,
       CAST(e->>'transfers_balance' AS BIGINT) AS transfers_balance,
       CAST(e->>'selected' AS BIGINT) AS selected,
       CAST(e->>'expected_goals' AS DOUBLE) AS expected_goals,
       CAST(e->>'expected_assists' AS DOUBLE) AS expected_assists,
       CAST(e->>'expected_goal_involvements' AS DOUBLE) AS expected_goal_involvements,
       CAST(e->>'expected_goals_conceded' AS DOUBLE) AS expected_goals_conceded,
       CAST(e->>'value' AS DOUBLE) / 10 AS value,
       ingestion_at
FROM elements
