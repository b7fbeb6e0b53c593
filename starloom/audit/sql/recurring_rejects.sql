WITH loads AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS load_number FROM etl_batch WHERE feed_name = 'FULL'
),
rejects AS (
    SELECT *, load_number - dense_rank() OVER (PARTITION BY source_key ORDER BY load_number) AS run
    FROM etl_error_log JOIN loads USING (batch_id)
    WHERE step_name = 'FACT_SALES' AND source_key IS NOT NULL
)
SELECT source_key, count(DISTINCT batch_id) AS load_count, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id,
       max(run_length) AS longest_run, last(error_code ORDER BY logged_at, error_id) AS latest_error_code
FROM (SELECT *, count(DISTINCT batch_id) OVER (PARTITION BY source_key, run) AS run_length FROM rejects)
GROUP BY source_key
HAVING load_count >= 2
