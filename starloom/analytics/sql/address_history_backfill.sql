WITH moments AS (
    SELECT customer_unique_id, as_time(order_purchase_timestamp) AS moment, count(*) AS orders,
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
SELECT customer_unique_id, version, address[1] AS zip_code_prefix, address[2] AS city, address[3] AS state,
       min(moment) AS effective_from, lead(min(moment), 1, TIMESTAMP '9999-12-31') OVER timeline AS effective_to,
       if(lead(version) OVER timeline IS NULL, 'Y', 'N') AS is_current, sum(orders)::BIGINT AS order_count
FROM numbered
GROUP BY customer_unique_id, version, address
WINDOW timeline AS (PARTITION BY customer_unique_id ORDER BY version)
