-- Calendar with missing summary figures as 0.
SELECT gameweek_id, is_current, deadline_time, finished AS is_finished, is_next, is_previous, average_entry_score,
       COALESCE(highest_score, 0) AS highest_score, COALESCE(most_selected, 0) AS most_selected,
       COALESCE(most_transferred_in, 0) AS most_transferred_in, COALESCE(most_captained, 0) AS most_captained,
       COALESCE(most_vice_captained, 0) AS most_vice_captained, ingestion_timestamp AS ingestion_at
FROM gameweeks
