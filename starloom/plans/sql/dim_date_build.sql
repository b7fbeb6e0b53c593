SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS calendar_date,
       isodow(d)::INTEGER AS day_of_week_num, dayname(d) AS day_name, day(d)::INTEGER AS day_of_month,
       week(d)::INTEGER AS iso_week_num, month(d)::INTEGER AS month_num, monthname(d) AS month_name,
       quarter(d)::INTEGER AS quarter_num, year(d)::INTEGER AS year_num, strftime(d, '%Y-%m') AS year_month,
       date_trunc('month', d)::DATE AS month_start_date, if(isodow(d) >= 6, 'Y', 'N') AS is_weekend
FROM (
    SELECT unnest(generate_series(DATE '2016-01-01', greatest(max(estimated_date), DATE '2019-12-31'), INTERVAL 1 DAY))
        AS d
    FROM extract_orders WHERE origin = 'raw'
)
