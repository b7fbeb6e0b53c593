SELECT month_start,
       count(*) FILTER (origin = 'raw') AS rows_a, count(*) FILTER (origin = 'updated') AS rows_b,
       sum(if(origin = 'raw', price, 0))::DECIMAL(18, 2) AS price_a,
       sum(if(origin = 'updated', price, 0))::DECIMAL(18, 2) AS price_b,
       min(builds) = 1 AS changed
FROM (
    SELECT *, count(*) OVER (PARTITION BY month_start, order_id, order_item_id, order_status, delivered_date, price)
        AS builds
    FROM judged_lines WHERE origin IN ('raw', 'updated') AND error_code IS NULL
)
GROUP BY month_start
