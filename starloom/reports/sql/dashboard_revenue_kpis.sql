WITH best AS (
    SELECT * FROM revenue_by_month
    WHERE order_count > 0 AND month_start BETWEEN DATE '2017-01-01' AND DATE '2018-08-01'
    ORDER BY revenue DESC, month_start LIMIT 1
)
SELECT coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT order_id) AS order_count,
       (((sum(price) * 200)::BIGINT + order_count) // nullif(2 * order_count, 0) * 0.01)::DECIMAL(18, 2)
           AS avg_order_value,
       (SELECT month_start FROM best) AS best_month,
       (SELECT revenue FROM best) AS best_month_revenue,
       (SELECT mom_growth_pct FROM best) AS best_month_growth_pct,
       coalesce(sum(price) FILTER (year(order_date) = 2017), 0)::DECIMAL(18, 2) AS ytd_2017,
       coalesce(sum(price) FILTER (year(order_date) = 2018), 0)::DECIMAL(18, 2) AS ytd_2018
FROM sales
WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'
