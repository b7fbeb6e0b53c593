WITH spoiled_files AS (
    SELECT file_id FROM (SELECT file_id, unnest(fields[5:9]) AS measure FROM records WHERE layout = 'products')
    WHERE measure IS NOT NULL AND as_number(measure) IS NULL
),
loads AS (
    SELECT *, 1::BIGINT AS batch_id FROM raw_products
    UNION ALL
    SELECT fields[1], fields[2], fields[3], fields[4], fields[5], fields[6], fields[7], fields[8], fields[9], 2
    FROM records ANTI JOIN spoiled_files USING (file_id)
    WHERE layout = 'products'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY fields[1])
),
variants AS (
    SELECT product_id, coalesce(product_category_name, 'sem_categoria') AS category_name_pt,
           coalesce(product_category_name_english, product_category_name, 'unknown') AS category_name_en,
           as_number(product_weight_g) AS weight_g, as_number(product_length_cm) AS length_cm,
           as_number(product_height_cm) AS height_cm, as_number(product_width_cm) AS width_cm,
           as_number(product_photos_qty) AS photos_qty, min(batch_id) AS load_batch_id
    FROM loads LEFT JOIN raw_categories USING (product_category_name)
    WHERE product_id <> 'UNKNOWN'
    GROUP BY ALL
)
SELECT * FROM variants QUALIFY load_batch_id = max(load_batch_id) OVER (PARTITION BY product_id)
UNION ALL SELECT 'UNKNOWN', 'desconhecido', 'unknown', NULL, NULL, NULL, NULL, NULL, NULL
