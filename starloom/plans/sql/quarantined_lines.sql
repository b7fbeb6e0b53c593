SELECT order_id, item_text AS order_item_id, left(order_id || '|' || item_text, 200) AS source_key, error_code,
       price_text AS price, freight_text AS freight_value, order_purchase_timestamp
FROM judged_lines
WHERE origin = 'raw' AND error_code IS NOT NULL
