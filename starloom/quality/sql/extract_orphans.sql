SELECT relation, key_value, count(*) AS row_count
FROM (
    SELECT 'line_order' AS relation, order_id AS key_value FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'line_product', product_id FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'line_seller', seller_id FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL SELECT 'payment_order', order_id FROM raw_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_customer', customer_id FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'order_lines', order_id FROM raw_orders ANTI JOIN raw_order_items USING (order_id)
    UNION ALL SELECT 'order_payments', order_id FROM raw_orders ANTI JOIN raw_payments USING (order_id)
    UNION ALL SELECT 'customer_order', customer_id FROM raw_customers ANTI JOIN raw_orders USING (customer_id)
    UNION ALL SELECT 'product_category', product_category_name
    FROM raw_products LEFT JOIN raw_categories USING (product_category_name) WHERE product_category_name_english IS NULL
)
WHERE key_value IS NOT NULL
GROUP BY ALL
