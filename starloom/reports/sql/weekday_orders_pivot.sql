SELECT isodow(order_date)::INTEGER AS day_of_week_num, dayname(order_date) AS day_name,
       count(DISTINCT order_id) FILTER (year(order_date) = 2017) AS orders_2017,
       count(DISTINCT order_id) FILTER (year(order_date) = 2018) AS orders_2018
FROM sales
WHERE year(order_date) IN (2017, 2018)
GROUP BY ALL
