WITH charges AS (
    SELECT order_id, coalesce(sum(as_amount(part)), 0)::DECIMAL(18, 2) AS charged,
           count(as_amount(part)) < count(*) AS bad
    FROM (SELECT order_id, unnest([price, freight_value]) AS part FROM (SELECT DISTINCT * FROM raw_order_items))
    GROUP BY order_id
),
payments AS (
    SELECT order_id, coalesce(sum(as_amount(payment_value)), 0)::DECIMAL(18, 2) AS paid,
           count(as_amount(payment_value)) < count(*) AS bad
    FROM (SELECT DISTINCT * FROM raw_payments)
    GROUP BY order_id
)
SELECT order_id, order_status,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN charged IS NULL THEN 'no_lines'
            WHEN charges.bad OR payments.bad THEN 'bad_amount'
            WHEN paid > charged THEN 'overpaid' WHEN paid < charged THEN 'underpaid' END AS finding,
       charged, paid, (paid - charged)::DECIMAL(18, 2) AS difference
FROM charges FULL JOIN payments USING (order_id) LEFT JOIN raw_orders USING (order_id)
WHERE finding IS NOT NULL
