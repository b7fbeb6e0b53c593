SELECT order_id, payment_sequential, payment_type, amount AS payment_value, payment_count, type_count
FROM primary_payments JOIN (
    SELECT order_id, count(DISTINCT payment_sequential) AS payment_count, count(DISTINCT payment_type) AS type_count
    FROM raw_payments GROUP BY order_id
) USING (order_id)
