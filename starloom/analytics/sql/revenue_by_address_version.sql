SELECT credited AS state,
       sum(if(basis = 'loaded', price, 0))::DECIMAL(18, 2) AS loaded_revenue,
       sum(if(basis = 'purchase', price, 0))::DECIMAL(18, 2) AS purchase_revenue,
       sum(if(basis = 'current', price, 0))::DECIMAL(18, 2) AS current_revenue
FROM (
    SELECT price, unnest(['loaded', 'purchase', 'current']) AS basis,
           unnest([customer_state, purchase_state, state]) AS credited
    FROM sales LEFT JOIN (FROM address_versions WHERE is_current = 'Y') USING (customer_unique_id)
)
GROUP BY credited
