SELECT customer_state, category, grouping_level,
       count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT customer_state, category, 0 AS grouping_level, order_id, price FROM sales
    UNION ALL SELECT customer_state, 'ALL CATEGORIES', 1, order_id, price FROM sales
    UNION ALL SELECT 'ALL STATES', 'ALL CATEGORIES', 3, order_id, price FROM sales
)
GROUP BY ALL
