-- uses: borrower_repayment
SELECT customer_id, round(on_time_percent::TEXT::DECIMAL(38, 18), 2)::DECIMAL(5, 2) AS pct_on_time,
       10 + 30 * ((pct_on_time >= 70)::INT + (pct_on_time >= 85)::INT + (pct_on_time >= 95)::INT) AS points_on_time,
       worst_severity, [100, 60, 30, 0, 0][worst_severity + 1] AS points_delinquency
FROM borrower_repayment
