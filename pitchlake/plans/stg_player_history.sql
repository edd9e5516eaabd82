-- Newest fetch per player and gameweek (a NULL fetch time counts as newest).
SELECT * EXCLUDE (payload_id)
FROM history_elements_all
QUALIFY row_number() OVER (
    PARTITION BY player_id, gameweek_id
    ORDER BY ingestion_at DESC NULLS FIRST, kickoff_at DESC NULLS LAST, fixture_id DESC NULLS LAST,
             bonus DESC NULLS LAST) = 1
