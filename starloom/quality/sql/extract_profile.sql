WITH cells AS (
    SELECT 'raw_customers' AS table_name, *
    FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_orders', * FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_items', *
    FROM raw_order_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_payments', * FROM raw_payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', * FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_sellers', * FROM raw_sellers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_categories', *
    FROM raw_categories UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(occurrences) AS row_count, count(occurrences) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       min(length(cell))::INTEGER AS min_length, max(length(cell))::INTEGER AS max_length,
       min(cell) AS min_value, max(cell) AS max_value,
       first(cell ORDER BY occurrences DESC, cell) AS top_value, coalesce(max(occurrences), 0) AS top_count
FROM (SELECT DISTINCT table_name, column_name FROM information_schema.columns WHERE starts_with(table_name, 'raw_'))
LEFT JOIN (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS occurrences FROM cells)
    USING (table_name, column_name)
GROUP BY ALL
