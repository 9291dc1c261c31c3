-- uses: customer_scorecard loan_status
SELECT risk_grade, product_id, count(*) AS n_loans, count(DISTINCT customer_id) AS n_customers,
       sum(outstanding_balance)::DECIMAL(22, 2) AS outstanding,
       sum(if(days_past_due >= 30, outstanding_balance, 0))::DECIMAL(22, 2) AS overdue_outstanding,
       sum(greatest(outstanding_balance - coalesce(list_sum([item.estimated_value FOR item IN collateral]), 0), 0))
           ::DECIMAL(22, 2) AS unsecured
FROM loan_status JOIN loan_applications USING (application_id, customer_id)
LEFT JOIN customer_scorecard USING (customer_id)
GROUP BY risk_grade, product_id
