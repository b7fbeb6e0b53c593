SELECT breakdown, year_num, payment_type, count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT 'YEAR' AS breakdown, year(order_date)::INTEGER AS year_num, NULL AS payment_type, order_id, price FROM sales
    UNION ALL SELECT 'PAYMENT TYPE', NULL, label, order_id, price FROM sales JOIN payment_types ON code = payment_code
    UNION ALL SELECT 'TOTAL', NULL, NULL, order_id, price FROM sales
)
GROUP BY ALL
