WITH postings AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month_start,
           make_timestamp(epoch_us(posted_at))::DATE AS posted_on,
           date_trunc('month', posted_on) > month_start AS is_late,
           if(category = 'income', amount, 0) AS earned, if(category = 'income', 0, abs(amount)) AS spent
    FROM retail_transactions JOIN retail_accounts USING (account_id)
)
SELECT customer_id, month_start, count(*) AS n_transactions, sum(earned)::DECIMAL(22, 2) AS income,
       sum(spent)::DECIMAL(22, 2) AS spending, count(*) FILTER (is_late) AS n_late,
       sum(if(is_late, earned, 0))::DECIMAL(22, 2) AS late_income,
       sum(if(is_late, spent, 0))::DECIMAL(22, 2) AS late_spending,
       max(CASE WHEN posted_on < DATE '2026-07-01' THEN 1 WHEN posted_on <= DATE '2026-09-30' THEN 2 ELSE 3 END)
           AS last_load
FROM postings
GROUP BY ALL
