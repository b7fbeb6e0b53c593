SELECT later.customer_unique_id, later.version,
       earlier.city AS from_city, earlier.state AS from_state, earlier.zip_code_prefix AS from_zip_prefix,
       later.city AS to_city, later.state AS to_state, later.zip_code_prefix AS to_zip_prefix,
       if(later.state <> earlier.state, 'Y', 'N') AS changed_state, later.effective_from AS recorded_at,
       later.is_current
FROM address_versions AS earlier
JOIN address_versions AS later
  ON later.customer_unique_id = earlier.customer_unique_id AND later.version = earlier.version + 1
