WITH holding AS (
    SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY product_id
)
SELECT link.product_id, other_product_id,
       (row_number() OVER (PARTITION BY link.product_id ORDER BY together DESC, other_product_id))::INTEGER AS position,
       together, together / own.baskets AS confidence,
       together / (own.baskets * other.baskets) * (SELECT count(DISTINCT order_id) FROM basket_items) AS lift
FROM product_links AS link
JOIN holding AS own ON own.product_id = link.product_id
JOIN holding AS other ON other.product_id = other_product_id
QUALIFY position <= 5
