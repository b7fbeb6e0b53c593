WITH timed AS (
    SELECT origin, order_id, order_status, [if(year(moment) BETWEEN 2016 AND 2019, moment, NULL) FOR moment IN [
        as_time(order_purchase_timestamp), as_time(order_approved_at), as_time(order_delivered_carrier_date),
        as_time(order_delivered_customer_date), as_time(order_estimated_delivery_date)
    ]] AS times
    FROM extract_orders WHERE origin <> 'delivery'
),
totals AS (
    SELECT origin, order_id, count(*) AS line_count, sum(price) AS price_total
    FROM (
        SELECT 'raw' AS origin, order_id, price FROM sound_lines
        UNION ALL SELECT 'updated', order_id, price FROM updated_fact
    )
    GROUP BY ALL
),
facts AS (
    SELECT origin, order_id, {
        order_status: order_status,
        order_date_key: strftime(times[1], '%Y%m%d')::INTEGER,
        approved_date_key: strftime(times[2], '%Y%m%d')::INTEGER,
        carrier_date_key: strftime(times[3], '%Y%m%d')::INTEGER,
        delivered_date_key: strftime(times[4], '%Y%m%d')::INTEGER,
        estimated_delivery_date_key: strftime(times[5], '%Y%m%d')::INTEGER,
        approval_seconds: date_diff('second', times[1], times[2]),
        handover_seconds: date_diff('second', times[2], times[3]),
        transit_seconds: date_diff('second', times[3], times[4]),
        line_count: coalesce(line_count, 0),
        price_total: coalesce(price_total, 0)::DECIMAL(18, 2)
    } AS fact
    FROM timed LEFT JOIN totals USING (origin, order_id)
)
SELECT order_id, unnest(later.fact), if(later.fact IS DISTINCT FROM earlier.fact, 2, 1)::BIGINT AS load_batch_id
FROM facts AS later LEFT JOIN (FROM facts WHERE origin = 'raw') AS earlier USING (order_id)
WHERE later.origin = 'updated'
