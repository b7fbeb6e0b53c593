WITH loads AS (
    SELECT seller_id, lpad(seller_zip_code_prefix, 5, '0') AS zip_code_prefix, seller_city AS city,
           seller_state AS state,
           1::BIGINT AS batch_id
    FROM raw_sellers
    UNION ALL SELECT fields[1], lpad(fields[2], 5, '0'), fields[3], fields[4], 2 FROM current_records
    WHERE layout = 'sellers'
),
variants AS (
    SELECT * EXCLUDE (batch_id), min(batch_id) AS load_batch_id FROM loads WHERE seller_id <> 'UNKNOWN' GROUP BY ALL
)
SELECT * FROM variants QUALIFY load_batch_id = max(load_batch_id) OVER (PARTITION BY seller_id)
UNION ALL SELECT 'UNKNOWN', NULL, 'Unknown', NULL, NULL
