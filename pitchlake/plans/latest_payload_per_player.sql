-- Newest raw payload row per requested id.
SELECT id, ingestion_timestamp, data, source_url, endpoint_name
FROM raw_element_summary
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS FIRST, data DESC NULLS LAST,
                           source_url DESC, endpoint_name DESC) = 1
