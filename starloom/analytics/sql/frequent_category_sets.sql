WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, category, (SELECT count(DISTINCT order_id) FROM sales) AS baskets FROM sales
),
holders (order_id, names, baskets) AS (
    SELECT DISTINCT order_id, []::VARCHAR[], baskets FROM contents
    UNION ALL
    SELECT order_id, list_append(names, category), contents.baskets
    FROM holders JOIN contents USING (order_id)
    WHERE coalesce(category > names[-1], true)
    QUALIFY count(*) OVER (PARTITION BY names, category) >= greatest(5, contents.baskets / 1000)
)
SELECT array_to_string(names, '|') AS categories, len(names)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / baskets AS support
FROM holders
WHERE len(names) > 0
GROUP BY names, baskets
