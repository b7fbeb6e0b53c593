SELECT *, ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_pct
FROM (
    SELECT months_since_first, count(*) AS cohort_count, sum(cohort_size)::BIGINT AS cohort_size,
           sum(active_customers)::BIGINT AS active_customers
    FROM retention_by_cohort
    WHERE cohort_month BETWEEN DATE '2017-01-01' AND DATE '2018-08-01' AND months_since_first BETWEEN 1 AND 12
    GROUP BY months_since_first
)
