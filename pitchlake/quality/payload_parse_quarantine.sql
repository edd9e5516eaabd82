-- Raw rows that staging cannot use, counted per id, fetch time and first failing reason.
WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM raw_element_summary),
bad_elements AS (
    SELECT DISTINCT rid
    FROM (SELECT rid, unnest(CAST(json_extract(data, '$.history') AS JSON[])) AS e
          FROM numbered
          WHERE data IS NOT NULL AND json_valid(data) AND json_type(data) = 'OBJECT'
            AND json_type(data, '$.history') = 'ARRAY')
    WHERE
           (e->>'element' IS NOT NULL AND TRY_CAST(e->>'element' AS BIGINT) IS NULL)
           OR (e->>'round' IS NOT NULL AND TRY_CAST(e->>'round' AS BIGINT) IS NULL)
           OR (e->>'fixture' IS NOT NULL AND TRY_CAST(e->>'fixture' AS BIGINT) IS NULL)
           OR (e->>'opponent_team' IS NOT NULL AND TRY_CAST(e->>'opponent_team' AS BIGINT) IS NULL)
           OR (e->>'total_points' IS NOT NULL AND TRY_CAST(e->>'total_points' AS BIGINT) IS NULL)
           OR (e->>'team_h_score' IS NOT NULL AND TRY_CAST(e->>'team_h_score' AS BIGINT) IS NULL)
           OR (e->>'team_a_score' IS NOT NULL AND TRY_CAST(e->>'team_a_score' AS BIGINT) IS NULL)
           OR (e->>'minutes' IS NOT NULL AND TRY_CAST(e->>'minutes' AS BIGINT) IS NULL)
           OR (e->>'goals_scored' IS NOT NULL AND TRY_CAST(e->>'goals_scored' AS BIGINT) IS NULL)
           OR (e->>'assists' IS NOT NULL AND TRY_CAST(e->>'assists' AS BIGINT) IS NULL)
           OR (e->>'clean_sheets' IS NOT NULL AND TRY_CAST(e->>'clean_sheets' AS BIGINT) IS NULL)
           OR (e->>'goals_conceded' IS NOT NULL AND TRY_CAST(e->>'goals_conceded' AS BIGINT) IS NULL)
           OR (e->>'own_goals' IS NOT NULL AND TRY_CAST(e->>'own_goals' AS BIGINT) IS NULL)
           OR (e->>'penalties_saved' IS NOT NULL AND TRY_CAST(e->>'penalties_saved' AS BIGINT) IS NULL)
           OR (e->>'penalties_missed' IS NOT NULL AND TRY_CAST(e->>'penalties_missed' AS BIGINT) IS NULL)
           OR (e->>'yellow_cards' IS NOT NULL AND TRY_CAST(e->>'yellow_cards' AS BIGINT) IS NULL)
           OR (e->>'red_cards' IS NOT NULL AND TRY_CAST(e->>'red_cards' AS BIGINT) IS NULL)
           OR (e->>'saves' IS NOT NULL AND TRY_CAST(e->>'saves' AS BIGINT) IS NULL)
           OR (e->>'bonus' IS NOT NULL AND TRY_CAST(e->>'bonus' AS BIGINT) IS NULL)
           OR (e->>'bps' IS NOT NULL AND TRY_CAST(e->>'bps' AS BIGINT) IS NULL)
           OR (e->>'influence' IS NOT NULL AND TRY_CAST(e->>'influence' AS DOUBLE) IS NULL)
           OR (e->>'creativity' IS NOT NULL AND TRY_CAST(e->>'creativity' AS DOUBLE) IS NULL)
           OR (e->>'threat' IS NOT NULL AND TRY_CAST(e->>'threat' AS DOUBLE) IS NULL)
           OR (e->>'ict_index' IS NOT NULL AND TRY_CAST(e->>'ict_index' AS DOUBLE) IS NULL)
           OR (e->>'transfers_in' IS NOT NULL AND TRY_CAST(e->>'transfers_in' AS BIGINT) IS NULL)
           OR (e->>'transfers_out' IS NOT NULL AND TRY_CAST(e->>'transfers_out' AS BIGINT) IS NULL)
           OR (e->>'transfers_balance' IS NOT NULL AND TRY_CAST(e->>'transfers_balance' AS BIGINT) IS NULL)
           OR (e->>'selected' IS NOT NULL AND TRY_CAST(e->>'selected' AS BIGINT) IS NULL)
           OR (e->>'expected_goals' IS NOT NULL AND TRY_CAST(e->>'expected_goals' AS DOUBLE) IS NULL)
           OR (e->>'expected_assists' IS NOT NULL AND TRY_CAST(e->>'expected_assists' AS DOUBLE) IS NULL)
           OR (e->>'expected_goal_involvements' IS NOT NULL AND TRY_CAST(e->>'expected_goal_involvements' AS DOUBLE) IS NULL)
           OR (e->>'expected_goals_conceded' IS NOT NULL AND TRY_CAST(e->>'expected_goals_conceded' AS DOUBLE) IS NULL)
           OR (e->>'value' IS NOT NULL AND TRY_CAST(e->>'value' AS DOUBLE) IS NULL)
),
classified AS (
    SELECT id, ingestion_timestamp,
           CASE WHEN data IS NULL THEN 'null_data'
                WHEN NOT json_valid(data) OR json_type(data) <> 'OBJECT' THEN 'invalid_json'
                WHEN json_type(data, '$.history') IS DISTINCT FROM 'ARRAY' THEN 'no_history'
                WHEN rid IN (SELECT rid FROM bad_elements) THEN 'bad_value' END AS reason
    FROM numbered
)
SELECT id, ingestion_timestamp, reason, count(*) AS rows
FROM classified WHERE reason IS NOT NULL
GROUP BY 1, 2, 3
