SELECT later.* EXCLUDE (origin),
       (SELECT count(*) FROM updated_fact WHERE written AND month_start = later.month_start) AS lines_written,
       earlier.order_count AS order_count_before, earlier.revenue AS revenue_before
FROM months_of_sales AS later LEFT JOIN revenue_by_month AS earlier USING (month_start)
WHERE origin = 'updated'
