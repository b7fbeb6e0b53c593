WITH tracked AS (
    SELECT customer_state AS state, order_date, delivered_date, estimated_date
    FROM extract_orders LEFT JOIN raw_customers USING (customer_id)
    WHERE origin = 'raw' AND order_status NOT IN ('canceled', 'unavailable') AND year(order_date) BETWEEN 2016 AND 2019
      AND (order_delivered_customer_date IS NULL OR delivered_date >= order_date)
)
SELECT state AS customer_state, calendar_date,
       count(*) FILTER (order_date = calendar_date) AS placed_orders,
       count(*) FILTER (is_open) AS open_orders,
       count(*) FILTER (is_open AND estimated_date < calendar_date) AS overdue_orders
FROM (
    SELECT *, order_date <= calendar_date AND coalesce(calendar_date < delivered_date, true) AS is_open
    FROM (
        SELECT *, unnest(generate_series(min(order_date) OVER (), max(order_date) OVER (), INTERVAL 1 DAY))::DATE
            AS calendar_date
        FROM tracked
    )
)
GROUP BY state, calendar_date
