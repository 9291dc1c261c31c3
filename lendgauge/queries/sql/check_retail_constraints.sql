WITH counted(rule_kind, target, n_rows, n_violations) AS (
    SELECT 'reference', 'retail_accounts.customer_id', count(*),
           count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM retail_customers)) FROM retail_accounts
    UNION ALL SELECT 'reference', 'retail_transactions.account_id', count(*),
           count(*) FILTER (account_id NOT IN (SELECT account_id FROM retail_accounts)) FROM retail_transactions
    UNION ALL SELECT 'reference', 'loan_applications.customer_id', count(*),
           count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM retail_customers)) FROM loan_applications
    UNION ALL SELECT 'reference', 'loan_applications.product_id', count(*),
           count(*) FILTER (product_id NOT IN (SELECT product_id FROM loan_products)) FROM loan_applications
    UNION ALL SELECT 'reference', 'loan_payments.application_id', count(*),
           count(*) FILTER (application_id NOT IN (SELECT application_id FROM loan_applications)) FROM loan_payments
    UNION ALL SELECT 'unique', 'retail_customers.national_id', count(*),
           count(*) - count(DISTINCT national_id) FROM retail_customers
    UNION ALL SELECT 'unique', 'loan_payments.due_date', count(*),
           count(*) - count(DISTINCT (application_id, due_date)) FROM loan_payments
    UNION ALL SELECT 'domain', 'retail_accounts.account_type', count(*),
           count(*) FILTER (account_type NOT IN ('savings', 'current')) FROM retail_accounts
    UNION ALL SELECT 'domain', 'retail_accounts.status', count(*),
           count(*) FILTER (status NOT IN ('active', 'dormant', 'closed')) FROM retail_accounts
    UNION ALL SELECT 'domain', 'loan_applications.status', count(*),
           count(*) FILTER (status NOT IN ('approved', 'rejected', 'pending')) FROM loan_applications
    UNION ALL SELECT 'domain', 'loan_payments.status', count(*),
           count(*) FILTER (status NOT IN ('on_time', 'late', 'missed')) FROM loan_payments
    UNION ALL SELECT 'domain', 'retail_customers.incomes', count(*),
           count(*) FILTER (len([e FOR e IN incomes IF coalesce(e.monthly_income, -1) < 0]) > 0) FROM retail_customers
    UNION ALL SELECT 'domain', 'retail_customers.prior_scores', count(*),
           count(*) FILTER (len([e FOR e IN prior_scores IF coalesce(e.score_value, 0) NOT BETWEEN 300 AND 850]) > 0)
           FROM retail_customers
    UNION ALL SELECT 'lifecycle', 'retail_transactions.transaction_date', count(*),
           count(*) FILTER (transaction_date < open_date)
    FROM retail_transactions LEFT JOIN retail_accounts USING (account_id)
    UNION ALL SELECT 'lifecycle', 'loan_applications.disbursement_date', count(*),
           count(disbursement_date) FILTER (status <> 'approved') FROM loan_applications
)
SELECT *, n_violations = 0 AS ok FROM counted
