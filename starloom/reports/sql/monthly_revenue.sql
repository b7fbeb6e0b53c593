SELECT * FROM revenue_by_month
