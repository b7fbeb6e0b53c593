WITH moved AS (
    SELECT filed.*
    FROM last_order_rows AS filed JOIN first_addresses AS loaded USING (customer_unique_id)
    WHERE address IS DISTINCT FROM first_address
      AND address IS DISTINCT FROM [loaded.zip_code_prefix, loaded.city, loaded.state]
)
SELECT customer_unique_id, 1 AS version, zip_code_prefix, city, state,
       TIMESTAMP '2019-07-01 02:00:00' AS effective_from, TIMESTAMP '2019-07-02 02:00:00' AS effective_to,
       'N' AS is_current, 2::BIGINT AS load_batch_id
FROM first_addresses SEMI JOIN moved USING (customer_unique_id)
UNION ALL
SELECT customer_unique_id, 2, zip_code_prefix, city, state, TIMESTAMP '2019-07-02 02:00:00', TIMESTAMP '9999-12-31',
       'Y', 2
FROM moved
