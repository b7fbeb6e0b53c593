SELECT 1 AS line_no,
    'month_start,year_num,month_num,order_count,revenue,avg_order_value,prev_month_revenue,mom_growth_pct,ytd_revenue'
    AS line
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY month_start))::INTEGER,
       concat(month_start, ',', year_num, ',', month_num, ',', order_count, ',', revenue, ',', avg_order_value, ',',
              prev_month_revenue, ',', mom_growth_pct, ',', ytd_revenue)
FROM revenue_by_month
