SELECT order_id, customer_id, order_status, order_delivered_customer_date,
       update_id AS last_update_id, extracted_at AS last_extracted_at,
       (SELECT count(DISTINCT update_id) FROM order_updates WHERE order_id = newest.order_id) AS update_count
FROM newest_updates AS newest
UNION ALL
SELECT order_id, customer_id, order_status, order_delivered_customer_date, NULL, NULL, 0
FROM raw_orders ANTI JOIN order_updates USING (order_id)
