SELECT order_id, order_item_id, 'product' AS dimension, product_id AS member_id, fields[2] AS member_attribute, price
FROM star_lines JOIN current_records ON layout = 'products' AND fields[1] = product_id
WHERE listed_product_id IS NULL
UNION ALL
SELECT order_id, order_item_id, 'seller', seller_id, fields[4], price
FROM star_lines JOIN current_records ON layout = 'sellers' AND fields[1] = seller_id
WHERE listed_seller_id IS NULL
