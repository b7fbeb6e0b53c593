SELECT customer_unique_id, place::INTEGER AS order_number, len(orders)::INTEGER AS total_orders,
       orders[place].id AS order_id, orders[place].day AS order_date, orders[place - 1].day AS previous_order_date,
       (order_date - previous_order_date)::INTEGER AS days_since_previous, orders[place + 1].day AS next_order_date
FROM (
    SELECT customer_unique_id, list_sort(list(DISTINCT {'day': order_date, 'id': order_id})) AS orders
    FROM person_sales GROUP BY ALL
), generate_series(1, len(orders)) AS places (place)
WHERE len(orders) >= 2
