SELECT *, 0::BIGINT AS rows_written, true AS same_content
FROM (
    SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(price), 0)::DECIMAL(18, 2) AS price_total
    FROM sound_lines
    UNION ALL SELECT 'dim_customer', count(DISTINCT customer_unique_id) + 1, NULL FROM raw_customers
    UNION ALL SELECT 'dim_product', count(*) + 1, NULL FROM raw_products
    UNION ALL SELECT 'dim_seller', count(*) + 1, NULL FROM raw_sellers
    UNION ALL SELECT 'dim_payment_type', count(DISTINCT nullif(payment_type, 'unknown')) + 1, NULL FROM raw_payments
    UNION ALL SELECT 'dim_date', 1461, NULL
)
