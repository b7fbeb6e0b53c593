WITH totals AS (
    SELECT seller_state, listed_seller_id, seller_city, (sum(price) * 100)::HUGEINT AS cents,
           count(DISTINCT order_id) AS order_count
    FROM sales GROUP BY ALL
)
SELECT seller_state, (1 + ahead)::INTEGER AS seller_rank, coalesce(listed_seller_id, 'UNKNOWN') AS seller_id,
       if(listed_seller_id IS NULL, 'Unknown', seller_city) AS seller_city,
       (cents * 0.01)::DECIMAL(18, 2) AS revenue, order_count,
       ((20000 * cents + whole) // nullif(2 * whole, 0) * 0.01)::DECIMAL(5, 2) AS state_revenue_share_pct
FROM totals AS own, LATERAL (
    SELECT count(*) FILTER (rival.cents > own.cents) AS ahead, sum(rival.cents) AS whole
    FROM totals AS rival WHERE rival.seller_state IS NOT DISTINCT FROM own.seller_state
)
WHERE ahead < 10
