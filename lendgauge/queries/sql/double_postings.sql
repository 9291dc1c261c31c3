SELECT account_id, transaction_date, amount, category, min(transaction_id) AS first_transaction_id,
       count(*) AS n_postings, (sum(amount) - amount)::DECIMAL(22, 2) AS excess_amount
FROM retail_transactions
GROUP BY account_id, transaction_date, amount, category
HAVING count(*) > 1
