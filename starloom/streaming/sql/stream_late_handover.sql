SELECT DISTINCT order_id, order_item_id, seller_id, as_time(shipping_limit_date) AS shipping_limit,
       as_time(order_delivered_carrier_date) AS handed_over,
       date_diff('second', shipping_limit, handed_over) AS seconds_late
FROM raw_order_items JOIN raw_orders USING (order_id)
WHERE handed_over > shipping_limit
