SELECT customer_unique_id, version + 1 AS version,
       latest.zip_code_prefix AS from_zip_prefix, latest.city AS from_city, latest.state AS from_state,
       loaded.zip_code_prefix AS to_zip_prefix, loaded.city AS to_city, loaded.state AS to_state
FROM address_versions AS latest JOIN first_addresses AS loaded USING (customer_unique_id)
WHERE is_current = 'Y' AND [from_zip_prefix, from_city, from_state] IS DISTINCT FROM [to_zip_prefix, to_city, to_state]
