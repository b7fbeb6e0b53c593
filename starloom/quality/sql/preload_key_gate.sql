WITH mentions AS (
    SELECT layout, 'seller' AS key_type, fields[4] AS key_value, line_id FROM records WHERE layout = 'order_items'
    UNION ALL SELECT layout, 'product', fields[3], line_id FROM records WHERE layout = 'order_items'
    UNION ALL SELECT layout, 'order', fields[1], line_id FROM records WHERE layout IN ('order_items', 'payments')
    UNION ALL SELECT layout, 'customer', fields[2], line_id FROM records WHERE layout = 'orders'
),
known AS (
    SELECT rtrim(layout, 's') AS key_type, fields[1] AS key_value FROM records
    UNION SELECT 'seller', seller_id FROM raw_sellers
    UNION SELECT 'product', product_id FROM raw_products
)
SELECT layout, key_type, key_value, count(*) AS record_count, min(line_id) AS first_line_id
FROM mentions ANTI JOIN known USING (key_type, key_value)
GROUP BY ALL
