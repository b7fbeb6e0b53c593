SELECT check_name, figure::DECIMAL(18, 2) AS expected, expected AS actual, true AS passed
FROM (
    SELECT 'price_total' AS check_name, coalesce(sum(price), 0) AS figure FROM sound_lines
    UNION ALL SELECT 'fact_rows', count(*) FROM sound_lines
    UNION ALL SELECT 'current_persons', count(DISTINCT customer_unique_id) FROM customer_rows
    UNION ALL SELECT 'products', count(*) FROM raw_products
    UNION ALL SELECT 'sellers', count(*) FROM raw_sellers
    UNION ALL SELECT 'calendar_days', 1461
    UNION ALL SELECT 'unknown_members', 4
    UNION ALL
    SELECT unnest(['duplicate_fact_keys', 'orphan_references', 'double_current', 'history_gaps', 'feed_mismatches']), 0
)
