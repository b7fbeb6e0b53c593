-- The CSV delivery.
field_limits (layout, limits) AS (
    VALUES ('customers', [50, 50, 20, 100, 20]),
           ('orders', [50, 50, 30, 30, 30, 30, 30, 30]),
           ('order_items', [50, 20, 50, 50, 30, 30, 30]),
           ('payments', [50, 20, 30, 20, 30]),
           ('products', [50, 100, 20, 20, 20, 20, 20, 20, 20]),
           ('sellers', [50, 20, 100, 20]),
           ('categories', [100, 100])
),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || content, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda part: nullif(CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
    ) AS fields
    FROM (SELECT *, regexp_replace(line, '\r\z', '') AS content FROM landing_lines WHERE line_no <> 1)
    WHERE content <> ''
),
data_lines AS (
    SELECT line_id, file_id, layout, line_no, fields, len(fields) < len(limits) AS is_short, CASE
        WHEN limits IS NULL OR NOT regexp_full_match(',' || content, '(,("([^"]|"")*"|[^",]*))+') THEN 'bad_form'
        WHEN len(fields) > len(limits) THEN 'too_many_fields'
        WHEN len(list_filter(list_zip(fields, limits), lambda pair: length(pair[1]) > pair[2])) > 0 THEN 'too_long'
    END AS fault
    FROM split_lines LEFT JOIN field_limits USING (layout)
),
records AS (
    SELECT * FROM data_lines QUALIFY count(fault) OVER (PARTITION BY file_id) = 0
),
current_records AS (
    SELECT *, CASE WHEN layout IN ('order_items', 'payments') THEN fields[2] ELSE '' END AS second_key
    FROM records
    WHERE fields[1] IS NOT NULL AND second_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY layout, fields[1], second_key ORDER BY line_id DESC) = 1
),

-- Three extracts: the raw tables, the same after the order updates, and the delivery.
newest_updates AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC, update_id DESC) = 1
),
extract_orders AS (
    SELECT *,
           as_time(order_purchase_timestamp)::DATE AS order_date,
           as_time(order_delivered_customer_date)::DATE AS delivered_date,
           as_time(order_estimated_delivery_date)::DATE AS estimated_date
    FROM (
        SELECT 'raw' AS origin, * FROM raw_orders
        UNION ALL SELECT 'updated', * FROM raw_orders ANTI JOIN order_updates USING (order_id)
        UNION ALL SELECT 'updated', * EXCLUDE (update_id, extracted_at) FROM newest_updates
        UNION ALL SELECT 'delivery', fields[1], fields[2], fields[3], fields[4], fields[5], fields[6], fields[7],
            fields[8]
        FROM current_records WHERE layout = 'orders'
    )
),
extract_items AS (
    SELECT origin, order_id, product_id, seller_id, shipping_limit_date,
           item.order_item_id AS item_text, item.price AS price_text, item.freight_value AS freight_text,
           as_number(item.order_item_id) AS order_item_id,
           as_amount(item.price) AS price,
           as_amount(item.freight_value) AS freight_value
    FROM (
        SELECT DISTINCT 'raw' AS origin, * FROM raw_order_items
        UNION ALL SELECT DISTINCT 'updated', * FROM raw_order_items
        UNION ALL SELECT 'delivery', fields[1], fields[2], fields[3], fields[4], fields[5], fields[6], fields[7]
        FROM current_records WHERE layout = 'order_items'
    ) AS item
),
judged_lines AS (
    SELECT *,
           date_trunc('month', order_date)::DATE AS month_start,
           strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
           strftime(delivered_date, '%Y%m%d')::INTEGER AS delivered_date_key,
           strftime(estimated_date, '%Y%m%d')::INTEGER AS estimated_delivery_date_key,
           CASE
               WHEN order_item_id IS NULL OR order_item_id > 999 OR length(order_id) > 32 OR length(order_status) > 20
                 OR (price_text IS NULL) <> (price IS NULL)
                 OR (freight_text IS NULL) <> (freight_value IS NULL)
                 OR (order_purchase_timestamp IS NULL) <> (order_date IS NULL)
                 OR (order_delivered_customer_date IS NULL) <> (delivered_date IS NULL)
                 OR (order_estimated_delivery_date IS NULL) <> (estimated_date IS NULL) THEN -6502
               WHEN order_status IS NULL OR order_date IS NULL OR price IS NULL OR freight_value IS NULL THEN -1400
               WHEN price < 0 OR freight_value < 0 THEN -2290
               WHEN year(order_date) NOT BETWEEN 2016 AND 2019
                 OR year(delivered_date) NOT BETWEEN 2016 AND 2019
                 OR year(estimated_date) NOT BETWEEN 2016 AND 2019 THEN -2291
           END AS error_code
    FROM extract_items LEFT JOIN extract_orders USING (origin, order_id)
),
sound_lines AS (
    SELECT * FROM judged_lines WHERE origin = 'raw' AND error_code IS NULL
),
-- The lines of a later extract, judged against the stored sound lines.
merged_lines AS (
    SELECT later.* EXCLUDE (error_code),
           kept.order_id IS NOT NULL AS was_stored,
           kept.order_status AS kept_status,
           kept.delivered_date_key AS kept_delivered_date_key,
           later.order_status IS DISTINCT FROM kept.order_status
               OR later.delivered_date IS DISTINCT FROM kept.delivered_date AS moved_on,
           CASE WHEN later.error_code = -6502 OR NOT was_stored THEN later.error_code
                WHEN moved_on AND later.order_status IS NULL THEN -1407
                WHEN moved_on AND year(later.delivered_date) NOT BETWEEN 2016 AND 2019 THEN -2291
           END AS error_code
    FROM judged_lines AS later
    LEFT JOIN sound_lines AS kept ON kept.order_id = later.order_id AND kept.order_item_id = later.order_item_id
),
-- The fact after the updated orders were merged into it, and whether that merge wrote the line.
updated_fact AS (
    SELECT order_id, coalesce(kept.month_start, accepted.month_start) AS month_start,
           coalesce(accepted.order_status, kept.order_status) AS order_status,
           coalesce(kept.price, accepted.price) AS price, moved_on IS NOT NULL AS written
    FROM sound_lines AS kept
    FULL JOIN (FROM merged_lines WHERE origin = 'updated' AND error_code IS NULL AND moved_on) AS accepted
        USING (order_id, order_item_id)
),

-- Persons and their addresses.
customer_rows AS (
    SELECT *,
           lpad(customer_zip_code_prefix, 5, '0') AS zip_code_prefix, customer_city AS city, customer_state AS state,
           (SELECT min(order_purchase_timestamp) FROM raw_orders WHERE customer_id = loaded.customer_id)
               AS purchase_text
    FROM (
        SELECT TIMESTAMP '2019-07-01 02:00:00' AS feed_at, *, false AS is_fed FROM raw_customers
        UNION ALL SELECT *, true FROM customer_feed WHERE feed_at > TIMESTAMP '2019-07-01 02:00:00'
    ) AS loaded
),
load_addresses AS (
    SELECT customer_unique_id, feed_at, is_fed, zip_code_prefix, city, state,
           dense_rank() OVER (ORDER BY feed_at) AS batch_id
    FROM customer_rows
    QUALIFY row_number()
        OVER (PARTITION BY customer_unique_id, feed_at ORDER BY purchase_text NULLS LAST, customer_id) = 1
),
first_addresses AS (
    SELECT customer_unique_id, zip_code_prefix, city, state FROM load_addresses WHERE NOT is_fed
),
address_versions AS (
    SELECT customer_unique_id, (row_number() OVER timeline)::INTEGER AS version, zip_code_prefix, city, state,
           feed_at AS effective_from,
           lead(feed_at, 1, TIMESTAMP '9999-12-31') OVER timeline AS effective_to,
           if(lead(feed_at) OVER timeline IS NULL, 'Y', 'N') AS is_current,
           coalesce(lead(batch_id) OVER timeline, batch_id) AS load_batch_id
    FROM (
        SELECT * FROM load_addresses
        QUALIFY [zip_code_prefix, city, state]
            IS DISTINCT FROM lag([zip_code_prefix, city, state]) OVER (PARTITION BY customer_unique_id ORDER BY feed_at)
    )
    WINDOW timeline AS (PARTITION BY customer_unique_id ORDER BY feed_at)
),
-- Each person's last customer row that has an order, beside the address of their first.
last_order_rows AS (
    SELECT customer_rows.*, [zip_code_prefix, city, state] AS address,
           first_value([zip_code_prefix, city, state]) OVER purchases AS first_address,
           count(DISTINCT [zip_code_prefix, city, state]) OVER (PARTITION BY customer_unique_id) AS address_count
    FROM customer_rows JOIN raw_orders USING (customer_id)
    WHERE NOT is_fed
    WINDOW purchases AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp NULLS LAST, customer_id)
    QUALIFY row_number() OVER purchases = count(*) OVER (PARTITION BY customer_unique_id)
),

-- Payments.
primary_payments AS (
    SELECT order_id, payment_sequential, payment_type, as_amount(payment_value) AS amount
    FROM raw_payments
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY amount DESC NULLS LAST, as_number(payment_sequential) NULLS LAST,
        payment_sequential
    ) = 1
),
payment_types AS (
    SELECT code, if(code = 'unknown', NULL, min(batch_id))::BIGINT AS load_batch_id, CASE code
        WHEN 'credit_card' THEN 'Credit card'
        WHEN 'debit_card' THEN 'Debit card'
        WHEN 'boleto' THEN 'Boleto (bank slip)'
        WHEN 'voucher' THEN 'Voucher'
        WHEN 'not_defined' THEN 'Not defined'
        ELSE array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN regexp_split_to_array(code, '[_ ]')], ' ')
    END AS label
    FROM (
        SELECT payment_type AS code, 1 AS batch_id FROM raw_payments
        UNION ALL SELECT fields[3], 2 FROM records WHERE layout = 'payments'
        UNION ALL SELECT 'unknown', NULL
    )
    WHERE code IS NOT NULL
    GROUP BY code
),

-- The star, flattened.
star_lines AS (
    SELECT sound_lines.*, customer_unique_id,
           first_addresses.city AS customer_city, first_addresses.state AS customer_state,
           raw_customers.customer_state AS purchase_state,
           raw_products.product_id AS listed_product_id, as_number(product_weight_g) AS weight_g,
           coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
           raw_sellers.seller_id AS listed_seller_id, seller_city, seller_state,
           coalesce(payment_type, 'unknown') AS payment_code
    FROM sound_lines
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN first_addresses USING (customer_unique_id)
    LEFT JOIN raw_products USING (product_id)
    LEFT JOIN raw_categories USING (product_category_name)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN primary_payments USING (order_id)
),
sales AS (
    SELECT * FROM star_lines WHERE order_status NOT IN ('canceled', 'unavailable')
),

-- Reports that others build on. DuckDB divides decimals as floats, so a quotient a / b is rounded
-- in whole numbers, as (2a + b) // 2b.
fact_sales AS (
    SELECT * FROM (
        SELECT origin, order_id, month_start, order_status, price FROM judged_lines
        WHERE origin <> 'updated' AND error_code IS NULL
        UNION ALL SELECT 'updated', order_id, month_start, order_status, price FROM updated_fact
    )
    WHERE order_status NOT IN ('canceled', 'unavailable')
),
months_of_sales AS (
    SELECT origin, month_start, year(month_start)::INTEGER AS year_num, month(month_start)::INTEGER AS month_num,
           order_count, (cents * 0.01)::DECIMAL(18, 2) AS revenue,
           ((2 * cents + order_count) // nullif(2 * order_count, 0) * 0.01)::DECIMAL(18, 2) AS avg_order_value,
           (earlier * 0.01)::DECIMAL(18, 2) AS prev_month_revenue,
           (sign(cents - earlier) * ((2000 * abs(cents - earlier) + earlier) // nullif(2 * earlier, 0))
               * 0.1)::DECIMAL(18, 1) AS mom_growth_pct,
           (sum(cents) OVER (PARTITION BY origin, year(month_start) ORDER BY month_start) * 0.01)::DECIMAL(18, 2)
               AS ytd_revenue
    FROM (
        SELECT origin, month_start, count(DISTINCT order_id) AS order_count,
               coalesce(sum(price) * 100, 0)::BIGINT AS cents,
               lag(cents) OVER (PARTITION BY origin ORDER BY month_start) AS earlier
        FROM (
            SELECT origin,
                   unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
            FROM fact_sales GROUP BY origin
        )
        LEFT JOIN fact_sales USING (origin, month_start)
        GROUP BY origin, month_start
    )
),
revenue_by_month AS (
    SELECT * EXCLUDE (origin) FROM months_of_sales WHERE origin = 'raw'
),
person_sales AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month,
           max(month_start) OVER () AS latest_month
    FROM sales
    WHERE customer_unique_id IS NOT NULL
),
retention_by_cohort AS (
    SELECT cohort_month, age::INTEGER AS months_since_first, count(DISTINCT customer_unique_id) AS cohort_size,
           count(DISTINCT customer_unique_id) FILTER (date_diff('month', cohort_month, month_start) = age)
               AS active_customers,
           ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_pct
    FROM (SELECT *, unnest(generate_series(least(35, date_diff('month', cohort_month, latest_month)))) AS age
        FROM person_sales)
    GROUP BY cohort_month, age
),
person_measures AS (
    SELECT customer_unique_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(18, 2) AS revenue
    FROM person_sales
    GROUP BY customer_unique_id
),

-- Baskets.
basket_items AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL
),
product_links AS (
    SELECT one.product_id, other.product_id AS other_product_id, count(*) AS together
    FROM basket_items AS one JOIN basket_items AS other USING (order_id)
    WHERE one.product_id <> other.product_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
