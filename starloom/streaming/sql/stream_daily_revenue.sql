SELECT order_date, seller_state, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(price)::DECIMAL(18, 2) AS revenue
FROM sales
GROUP BY ALL
