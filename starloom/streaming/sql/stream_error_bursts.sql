SELECT step_name, error_code, min(logged_at) AS burst_start, max(logged_at) AS burst_end, count(*) AS error_count,
       min(batch_id) AS first_batch_id
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY step_name, error_code ORDER BY logged_at) AS burst
    FROM (
        SELECT *, logged_at - INTERVAL 5 MINUTE > lag(logged_at)
            OVER (PARTITION BY step_name, error_code ORDER BY logged_at)
            AS after_pause
        FROM etl_error_log
    )
)
GROUP BY step_name, error_code, burst
