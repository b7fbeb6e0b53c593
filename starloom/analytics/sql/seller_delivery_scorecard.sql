SELECT seller_id, count(*) AS delivered_orders, count(*) FILTER (late) AS late_orders,
       ((20000 * late_orders + delivered_orders) // (2 * delivered_orders) * 0.01)::DECIMAL(5, 2) AS late_pct,
       count(*) FILTER (handed_over > shipping_limit) AS late_handovers, median(duration)::DOUBLE AS median_days
FROM (
    SELECT seller_id, order_id, delivered_date > estimated_date AS late, delivered_date - order_date AS duration,
           as_time(order_delivered_carrier_date) AS handed_over, min(as_time(shipping_limit_date)) AS shipping_limit
    FROM sound_lines
    WHERE seller_id IS NOT NULL AND order_status = 'delivered' AND delivered_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY seller_id
