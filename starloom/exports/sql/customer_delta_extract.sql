SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM last_order_rows
WHERE address IS DISTINCT FROM first_address
  AND (SELECT source_dir = 'RAW_DIR' AND status = 'SUCCESS' FROM etl_batch
      WHERE feed_name = 'FULL' ORDER BY batch_id DESC LIMIT 1)
