-- uses: ingest_loans chronological_split cashflow_features balance_features relationship_features
SELECT loan_id, account_id, loan_date, is_bad, status, split, first_trans_date, last_trans_date, months_observed,
       history_months, penalty_events, negative_balance_events, monthly_inflow, income_sources, dti, min_balance,
       balance_volatility, balance_trend, spend_to_income, has_card, joint_account, age_at_loan,
       district_unemployment, amount, duration_months, monthly_payment
FROM ingest_loans
JOIN chronological_split USING (loan_id, loan_date)
JOIN cashflow_features USING (loan_id)
JOIN balance_features USING (loan_id)
JOIN relationship_features USING (loan_id)
