SELECT month_start,
       CASE WHEN occurrence > 1 THEN 'copy'
            WHEN error_code = -6502 THEN 'unreadable'
            WHEN error_code = -1400 THEN 'incomplete'
            WHEN error_code = -2290 THEN 'negative'
            WHEN error_code = -2291 THEN 'off_calendar'
            WHEN order_status IN ('canceled', 'unavailable') THEN 'excluded'
            ELSE 'sale' END AS outcome,
       count(*) AS row_count,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS price_total,
       coalesce(sum(freight_value), 0)::DECIMAL(18, 2) AS freight_total
FROM (
    SELECT order_id, order_item_id AS item_text, row_number() OVER (PARTITION BY order_id, order_item_id) AS occurrence
    FROM raw_order_items
)
JOIN judged_lines USING (order_id, item_text)
WHERE origin = 'raw'
GROUP BY ALL
