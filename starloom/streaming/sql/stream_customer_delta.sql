SELECT * EXCLUDE (load_batch_id)
FROM address_versions
WHERE customer_unique_id IN (SELECT customer_unique_id FROM customer_rows WHERE is_fed)
