WITH accepted AS (
    SELECT * FROM merged_lines WHERE origin = 'delivery' AND error_code IS NULL AND moved_on
),
delivered_customers AS (
    SELECT fields[1] AS customer_id, fields[2] AS customer_unique_id,
           [lpad(fields[3], 5, '0'), fields[4], fields[5]] AS address,
           (SELECT min(order_purchase_timestamp) FROM extract_orders
            WHERE origin = 'delivery' AND extract_orders.customer_id = fields[1]) AS purchase_text
    FROM current_records WHERE layout = 'customers'
),
movers AS (
    SELECT customer_unique_id
    FROM delivered_customers JOIN first_addresses USING (customer_unique_id)
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_text NULLS LAST, customer_id) = 1
        AND address IS DISTINCT FROM [zip_code_prefix, city, state]
),
listed_sellers AS (
    SELECT seller_id FROM raw_sellers UNION SELECT fields[1] FROM current_records WHERE layout = 'sellers'
)
SELECT order_id, order_item_id, kept.order_date_key,
       if(moved_on, accepted.delivered_date_key, kept.delivered_date_key) AS delivered_date_key,
       if(moved_on, accepted.order_status, kept.order_status) AS order_status,
       coalesce(customer_unique_id, 'UNKNOWN') AS customer_unique_id, 1 AS customer_version,
       coalesce(listed_seller_id, 'UNKNOWN') AS seller_id, kept.price, if(moved_on, 2, 1)::BIGINT AS load_batch_id
FROM star_lines AS kept LEFT JOIN accepted USING (order_id, order_item_id)
UNION ALL
SELECT order_id, order_item_id, order_date_key, delivered_date_key, order_status,
       coalesce(customer_unique_id, 'UNKNOWN'), if(customer_unique_id IN (FROM movers), 2, 1),
       if(seller_id IN (FROM listed_sellers), seller_id, 'UNKNOWN'), price, 2
FROM accepted LEFT JOIN delivered_customers USING (customer_id)
WHERE NOT was_stored
