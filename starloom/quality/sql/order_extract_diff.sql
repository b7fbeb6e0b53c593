SELECT later.order_id, if(loaded.order_id IS NULL, 'added', 'changed') AS change_type,
       CASE WHEN loaded.order_id IS NOT NULL THEN concat_ws(',',
           if(later.customer_id IS DISTINCT FROM loaded.customer_id, 'customer_id', NULL),
           if(later.order_status IS DISTINCT FROM loaded.order_status, 'order_status', NULL),
           if(later.order_purchase_timestamp IS DISTINCT FROM loaded.order_purchase_timestamp,
              'order_purchase_timestamp', NULL),
           if(later.order_approved_at IS DISTINCT FROM loaded.order_approved_at, 'order_approved_at', NULL),
           if(later.order_delivered_carrier_date IS DISTINCT FROM loaded.order_delivered_carrier_date,
              'order_delivered_carrier_date', NULL),
           if(later.order_delivered_customer_date IS DISTINCT FROM loaded.order_delivered_customer_date,
              'order_delivered_customer_date', NULL),
           if(later.order_estimated_delivery_date IS DISTINCT FROM loaded.order_estimated_delivery_date,
              'order_estimated_delivery_date', NULL)
       ) END AS changed_columns,
       loaded.order_status AS old_status, later.order_status AS new_status, update_id
FROM newest_updates AS later LEFT JOIN raw_orders AS loaded ON loaded.order_id = later.order_id
WHERE changed_columns IS DISTINCT FROM ''
