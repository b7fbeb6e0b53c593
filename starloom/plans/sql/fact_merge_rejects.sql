SELECT order_id, item_text AS order_item_id, error_code, was_stored, kept_status, kept_delivered_date_key
FROM merged_lines
WHERE origin = 'updated' AND error_code IS NOT NULL
