SELECT month_start, dimension, count(*) AS line_count, count(*) - count(member) AS unknown_lines,
       sum(if(member IS NULL, price, 0))::DECIMAL(18, 2) AS unknown_price,
       ((20000 * unknown_lines + line_count) // (2 * line_count) * 0.01)::DECIMAL(5, 2) AS unknown_pct
FROM (
    SELECT month_start, price, unnest(['customer', 'product', 'seller', 'payment_type']) AS dimension,
           unnest([customer_unique_id, listed_product_id, listed_seller_id, nullif(payment_code, 'unknown')]) AS member
    FROM star_lines
)
GROUP BY month_start, dimension
