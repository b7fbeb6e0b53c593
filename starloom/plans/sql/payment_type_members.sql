SELECT code AS payment_type_code, label AS payment_type_desc, load_batch_id FROM payment_types
