SELECT batch_id, feed_name, started_at,
       if(repaired, TIMESTAMP '2019-07-01 02:00:00', finished_at) AS finished_at,
       if(repaired, 'FAILED', status) AS status,
       (SELECT count(*) FROM etl_error_log WHERE batch_id = batch.batch_id) + repaired::INTEGER AS error_count,
       repaired
FROM (SELECT *, status = 'RUNNING' AS repaired FROM etl_batch) AS batch
