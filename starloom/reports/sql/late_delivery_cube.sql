SELECT if(grouping_level >= 2, 'ALL STATES', state) AS customer_state,
       if(grouping_level % 2 = 1, 'ALL YEARS', year(order_date)::VARCHAR) AS order_year,
       grouping_level,
       count(DISTINCT order_id) AS delivered_orders,
       count(DISTINCT order_id) FILTER (delivered_date > estimated_date) AS late_orders,
       ((20000 * late_orders + delivered_orders) // (2 * delivered_orders) * 0.01)::DECIMAL(5, 2) AS late_pct
FROM (SELECT * RENAME (customer_state AS state), unnest([0, 1, 2, 3]) AS grouping_level FROM star_lines)
WHERE order_status = 'delivered' AND delivered_date IS NOT NULL
GROUP BY 1, 2, 3
