WITH moments AS (
    SELECT customer_unique_id, as_time(order_purchase_timestamp) AS moment,
           last([zip_code_prefix, city, state] ORDER BY customer_id) AS address
    FROM customer_rows JOIN raw_orders USING (customer_id)
    WHERE NOT is_fed AND moment IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, (count_if(opens) OVER (PARTITION BY customer_unique_id ORDER BY moment))::INTEGER AS version
    FROM (
        SELECT *, address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_unique_id ORDER BY moment) AS opens
        FROM moments
    )
)
SELECT order_id, order_item_id, coalesce(customer_unique_id, 'UNKNOWN') AS customer_unique_id,
       coalesce(version, 1) AS customer_version, address[1] AS zip_code_prefix,
       if(version IS NULL, 'Unknown', address[2]) AS city, address[3] AS state,
       version IS NOT NULL AND address IS DISTINCT FROM [loaded.zip_code_prefix, loaded.city, loaded.state]
           AS address_changed,
       price
FROM (SELECT *, as_time(order_purchase_timestamp) AS moment FROM star_lines)
LEFT JOIN numbered USING (customer_unique_id, moment)
LEFT JOIN first_addresses AS loaded USING (customer_unique_id)
