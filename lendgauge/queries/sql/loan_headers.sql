-- uses: loan_score loan_features ingest_accounts warning_transactions
SELECT loan_id, loan_date, amount, duration_months, monthly_payment, open_date, months_observed, split, score, grade,
       approved, (SELECT count(*) FROM warning_transactions AS w WHERE w.loan_id = loan_score.loan_id) AS n_warnings,
       status, is_bad
FROM loan_score JOIN loan_features USING (loan_id, split, status, is_bad) JOIN ingest_accounts USING (account_id)
