-- Team dimension.
SELECT * EXCLUDE (ingestion_at) FROM stg_teams
