SELECT order_id, item_text AS order_item_id, 'fact' AS destination, error_code, order_date_key, price,
       coalesce(listed_product_id, 'UNKNOWN') AS product_id, coalesce(listed_seller_id, 'UNKNOWN') AS seller_id
FROM star_lines
UNION ALL
SELECT order_id, item_text, 'quarantine', error_code, NULL, NULL, NULL, NULL
FROM judged_lines WHERE origin = 'raw' AND error_code IS NOT NULL
