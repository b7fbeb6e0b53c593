SELECT order_id, order_item_id, order_date, strftime(order_date, '%Y-%m') AS year_month,
       coalesce(customer_unique_id, 'UNKNOWN') AS customer_unique_id,
       if(sales.customer_unique_id IS NULL, 'Unknown', customer_city) AS customer_city, customer_state,
       coalesce(listed_product_id, 'UNKNOWN') AS product_id, category, weight_g,
       coalesce(listed_seller_id, 'UNKNOWN') AS seller_id, seller_state, price, freight_value
FROM sales
