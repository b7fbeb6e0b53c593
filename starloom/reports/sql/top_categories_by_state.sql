WITH totals AS (
    SELECT customer_state, category, sum(price)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_id) AS order_count
    FROM sales GROUP BY ALL
)
SELECT * FROM (
    SELECT customer_state,
           (SELECT 1 + count(*)::INTEGER FROM totals AS rival
            WHERE rival.customer_state IS NOT DISTINCT FROM own.customer_state AND rival.revenue > own.revenue)
                AS category_rank,
           category, revenue, order_count
    FROM totals AS own
)
WHERE category_rank <= 3
