SELECT month_start,
       (card * 0.01)::DECIMAL(18, 2) AS credit_card_revenue,
       (slip * 0.01)::DECIMAL(18, 2) AS boleto_revenue,
       (voucher * 0.01)::DECIMAL(18, 2) AS voucher_revenue,
       (debit * 0.01)::DECIMAL(18, 2) AS debit_card_revenue,
       ((total - card - slip - voucher - debit) * 0.01)::DECIMAL(18, 2) AS other_revenue,
       (total * 0.01)::DECIMAL(18, 2) AS total_revenue,
       ((2000 * card + total) // nullif(2 * total, 0) * 0.1)::DECIMAL(4, 1) AS credit_card_share_pct,
       ((2000 * slip + total) // nullif(2 * total, 0) * 0.1)::DECIMAL(4, 1) AS boleto_share_pct
FROM (
    SELECT month_start, sum(cents) AS total,
           sum(if(payment_code = 'credit_card', cents, 0)) AS card,
           sum(if(payment_code = 'boleto', cents, 0)) AS slip,
           sum(if(payment_code = 'voucher', cents, 0)) AS voucher,
           sum(if(payment_code = 'debit_card', cents, 0)) AS debit
    FROM (SELECT *, (price * 100)::BIGINT AS cents FROM sales)
    GROUP BY month_start
)
