-- uses: lookback_window
SELECT loan_id, date_trunc('month', trans_date)::DATE AS month_start, count(*) AS n_transactions,
       sum(if(trans_type = 'credit', amount, 0))::DECIMAL(22, 2) AS money_in,
       sum(if(trans_type = 'withdrawal', amount, 0))::DECIMAL(22, 2) AS money_out,
       last(balance ORDER BY trans_date, trans_id) AS end_balance
FROM lookback_window
GROUP BY ALL
