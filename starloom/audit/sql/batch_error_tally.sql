SELECT batch_id, feed_name, status, count(error_id) AS error_count,
       count(error_id) FILTER (error_code = -6502) AS conversion_errors,
       count(error_id) FILTER (error_code = -2291) AS foreign_key_errors,
       count(error_id) FILTER (coalesce(error_code, 0) NOT IN (-6502, -2291)) AS other_errors,
       count(DISTINCT source_key) AS distinct_keys,
       lag(error_count) OVER (PARTITION BY feed_name ORDER BY batch_id) AS previous_error_count,
       date_diff('second', started_at, finished_at) AS duration_seconds
FROM etl_batch LEFT JOIN etl_error_log USING (batch_id)
GROUP BY batch_id, feed_name, status, started_at, finished_at
