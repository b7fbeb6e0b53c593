SELECT 'customer' AS key_type, customer_unique_id AS key_value FROM customer_rows
UNION SELECT 'product', product_id FROM raw_products WHERE product_id <> 'UNKNOWN'
UNION SELECT 'seller', seller_id FROM raw_sellers WHERE seller_id <> 'UNKNOWN'
