-- Exactly repeated raw rows.
SELECT id, ingestion_timestamp, md5(data) AS data_md5, source_url, endpoint_name, count(*) AS copies
FROM raw_element_summary
GROUP BY id, ingestion_timestamp, data, source_url, endpoint_name
HAVING count(*) > 1
