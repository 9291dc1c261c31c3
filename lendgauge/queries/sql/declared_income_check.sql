-- uses: income_capacity
WITH paid_in AS (
    SELECT customer_id, count(DISTINCT last_day(transaction_date))::INT AS n_months,
           sum(amount) / n_months AS observed_income
    FROM retail_transactions JOIN retail_accounts USING (account_id) WHERE category = 'income' GROUP BY customer_id
)
SELECT customer_id, total_monthly_income AS declared_income, coalesce(n_months, 0) AS income_months, observed_income,
       if(observed_income > 0, declared_income / observed_income, NULL) AS declared_to_observed
FROM income_capacity LEFT JOIN paid_in USING (customer_id)
