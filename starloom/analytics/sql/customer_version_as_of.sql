SELECT DISTINCT update_id, order_id, extracted_at, raw_customers.customer_unique_id, version, state,
       effective_from AS valid_from
FROM order_updates
LEFT JOIN raw_customers USING (customer_id)
ASOF LEFT JOIN address_versions
    ON address_versions.customer_unique_id = raw_customers.customer_unique_id AND extracted_at >= effective_from
