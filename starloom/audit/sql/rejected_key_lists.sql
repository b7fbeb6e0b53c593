SELECT batch_id, count(*) AS key_count, string_agg(source_key, ',' ORDER BY source_key) AS source_keys
FROM etl_error_log
WHERE source_key IS NOT NULL
GROUP BY batch_id
