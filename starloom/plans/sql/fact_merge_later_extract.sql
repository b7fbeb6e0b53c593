WITH accepted AS (
    SELECT * FROM merged_lines WHERE origin = 'updated' AND error_code IS NULL AND moved_on
)
SELECT order_id, order_item_id, kept.order_date_key,
       if(moved_on, accepted.delivered_date_key, kept.delivered_date_key) AS delivered_date_key,
       kept.estimated_delivery_date_key, if(moved_on, accepted.order_status, kept.order_status) AS order_status,
       kept.price, kept.freight_value, if(moved_on, 2, 1)::BIGINT AS load_batch_id
FROM sound_lines AS kept LEFT JOIN accepted USING (order_id, order_item_id)
UNION ALL
SELECT order_id, order_item_id, order_date_key, delivered_date_key, estimated_delivery_date_key, order_status,
       price, freight_value, 2
FROM accepted WHERE NOT was_stored
