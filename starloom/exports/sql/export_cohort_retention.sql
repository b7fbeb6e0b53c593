SELECT 1 AS line_no, 'cohort_month,months_since_first,cohort_size,active_customers,retention_pct' AS line
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY cohort_month, months_since_first))::INTEGER,
       concat_ws(',', cohort_month, months_since_first, cohort_size, active_customers, retention_pct)
FROM retention_by_cohort
