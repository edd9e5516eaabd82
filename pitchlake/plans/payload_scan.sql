-- The raw payload table as stored.
SELECT id, ingestion_timestamp, data, source_url, endpoint_name FROM raw_element_summary
