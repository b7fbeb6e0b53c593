SELECT product_id, position, units, (cents * 0.01)::DECIMAL(18, 2) AS revenue,
       (through * 0.01)::DECIMAL(18, 2) AS cumulative_revenue,
       ((20000 * through + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5, 2) AS cumulative_pct,
       CASE WHEN 100 * (through - cents) < 80 * total THEN 'A' WHEN 100 * (through - cents) < 95 * total THEN 'B'
           ELSE 'C' END
           AS revenue_class
FROM (
    SELECT *, row_number() OVER ranking AS position, sum(cents) OVER ranking AS through, sum(cents) OVER () AS total
    FROM (
        SELECT product_id, count(*) AS units, (sum(price) * 100)::BIGINT AS cents
        FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
    )
    WINDOW ranking AS (ORDER BY cents DESC, product_id)
)
