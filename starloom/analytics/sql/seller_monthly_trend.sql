SELECT seller_id, month_start, order_count, (cents * 0.01)::DECIMAL(18, 2) AS revenue,
       (sign(cents - earlier) * ((2000 * abs(cents - earlier) + earlier) // nullif(2 * earlier, 0))
           * 0.1)::DECIMAL(18, 1) AS mom_growth_pct,
       (sum(cents) OVER (PARTITION BY seller_id, year(month_start) ORDER BY month_start) * 0.01)::DECIMAL(18, 2)
           AS ytd_revenue,
       (rank() OVER (PARTITION BY month_start ORDER BY cents DESC))::INTEGER AS month_rank
FROM (
    SELECT seller_id, month_start, count(DISTINCT order_id) AS order_count,
           coalesce(sum(price) * 100, 0)::BIGINT AS cents,
           lag(cents) OVER (PARTITION BY seller_id ORDER BY month_start) AS earlier
    FROM (
        SELECT seller_id,
               unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM sales WHERE seller_id IS NOT NULL GROUP BY seller_id
    )
    LEFT JOIN sales USING (seller_id, month_start)
    GROUP BY seller_id, month_start
)
