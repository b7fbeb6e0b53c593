SELECT category,
       (sum(price) FILTER (period = 20171))::DECIMAL(18, 2) AS rev_2017_q1,
       (sum(price) FILTER (period = 20172))::DECIMAL(18, 2) AS rev_2017_q2,
       (sum(price) FILTER (period = 20173))::DECIMAL(18, 2) AS rev_2017_q3,
       (sum(price) FILTER (period = 20174))::DECIMAL(18, 2) AS rev_2017_q4,
       (sum(price) FILTER (period = 20181))::DECIMAL(18, 2) AS rev_2018_q1,
       (sum(price) FILTER (period = 20182))::DECIMAL(18, 2) AS rev_2018_q2,
       (sum(price) FILTER (period = 20183))::DECIMAL(18, 2) AS rev_2018_q3,
       (sum(price) FILTER (period = 20184))::DECIMAL(18, 2) AS rev_2018_q4
FROM (SELECT *, 10 * year(order_date) + quarter(order_date) AS period FROM sales)
WHERE period BETWEEN 20171 AND 20184
GROUP BY category
