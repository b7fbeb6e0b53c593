SELECT order_id, order_item_id, order_date_key, delivered_date_key, estimated_delivery_date_key,
       coalesce(customer_unique_id, 'UNKNOWN') AS customer_unique_id,
       coalesce(listed_product_id, 'UNKNOWN') AS product_id,
       coalesce(listed_seller_id, 'UNKNOWN') AS seller_id,
       payment_code AS payment_type_code, order_status, price, freight_value, 1::BIGINT AS load_batch_id
FROM star_lines
