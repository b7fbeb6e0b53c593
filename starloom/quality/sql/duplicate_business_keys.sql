SELECT table_name, key_1, key_2, count(*) AS row_count, count(DISTINCT content) AS variant_count,
       variant_count > 1 AS conflicting
FROM (
    SELECT 'raw_order_items' AS table_name, order_id AS key_1, order_item_id AS key_2,
           [product_id, seller_id, shipping_limit_date, price, freight_value] AS content
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_payments', order_id, payment_sequential, [payment_type, payment_installments, payment_value]
    FROM raw_payments
    UNION ALL
    SELECT 'order_updates', order_id, NULL,
           [customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date]
    FROM order_updates
    UNION ALL
    SELECT 'customer_feed', customer_unique_id, NULL,
           [customer_id, customer_zip_code_prefix, customer_city, customer_state]
    FROM customer_feed
)
GROUP BY table_name, key_1, key_2
HAVING count(*) > 1
