WITH RECURSIVE reached (product_id, start_id) AS (
    SELECT product_id, product_id FROM product_links GROUP BY product_id HAVING product_id < min(other_product_id)
    UNION
    SELECT other_product_id, start_id FROM reached JOIN product_links USING (product_id)
    WHERE other_product_id > start_id
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, link_count
FROM (SELECT product_id, min(start_id) AS group_id FROM reached GROUP BY product_id)
JOIN (SELECT product_id, count(*) AS link_count FROM product_links GROUP BY product_id) USING (product_id)
