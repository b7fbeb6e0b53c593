WITH weighted AS (
    SELECT order_id, order_item_id,
           if(sum(price + freight_value) OVER (PARTITION BY order_id) = 0, 1, ((price + freight_value) * 100)::HUGEINT)
               AS weight
    FROM sound_lines
),
stacked AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS through,
           sum(weight) OVER (PARTITION BY order_id) AS total
    FROM weighted
),
paid AS (
    SELECT order_id, coalesce(payment_type, 'unknown') AS code, (sum(as_amount(payment_value)) * 100)::HUGEINT AS cents
    FROM (SELECT DISTINCT * FROM raw_payments)
    WHERE as_amount(payment_value) >= 0
    GROUP BY ALL
)
SELECT order_id, order_item_id, code AS payment_type,
       (((2 * cents * through + total) // (2 * total) - (2 * cents * (through - weight) + total) // (2 * total))
           * 0.01)::DECIMAL(18, 2) AS allocated
FROM stacked JOIN paid USING (order_id)
