SELECT batch_id, page, count(*) AS key_count, string_agg(source_key, ',' ORDER BY source_key) AS source_keys
FROM (
    SELECT *, (row_number() OVER (PARTITION BY batch_id ORDER BY source_key) + 9999) // 10000 AS page
    FROM etl_error_log WHERE source_key IS NOT NULL
)
GROUP BY batch_id, page
