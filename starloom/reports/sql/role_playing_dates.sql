SELECT strftime(order_date, '%Y-%m') AS order_month,
       strftime(estimated_date, '%Y-%m') AS estimated_month,
       strftime(delivered_date, '%Y-%m') AS delivered_month,
       count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT order_id) FILTER (isodow(delivered_date) >= 6) AS weekend_deliveries
FROM sales
GROUP BY ALL
