WITH tagged AS (
    SELECT *, date_diff('month', cohort_month, month_start) AS age,
           first_value(category) OVER (PARTITION BY customer_unique_id ORDER BY order_date, order_id, order_item_id)
               AS first_category
    FROM person_sales
),
grid AS (
    SELECT cohort_month, first_category, count(DISTINCT customer_unique_id) AS cohort_size,
           unnest(generate_series(date_diff('month', cohort_month, max(latest_month)))) AS age
    FROM tagged GROUP BY cohort_month, first_category
)
SELECT *, (((cumulative_revenue * 200)::BIGINT + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(18, 2)
    AS value_per_person
FROM (
    SELECT cohort_month, first_category, age::INTEGER AS months_since_first, cohort_size,
           coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
           (sum(revenue) OVER (PARTITION BY cohort_month, first_category ORDER BY age))::DECIMAL(18, 2)
               AS cumulative_revenue
    FROM grid LEFT JOIN tagged USING (cohort_month, first_category, age)
    GROUP BY cohort_month, first_category, age, cohort_size
)
