-- uses: loan_features
SELECT * FROM (
    SELECT loan_id, split, is_bad, months_observed, loan_date,
           COLUMNS(['penalty_events', 'negative_balance_events', 'dti', 'income_sources', 'monthly_inflow',
                    'balance_volatility', 'min_balance', 'balance_trend', 'spend_to_income', 'history_months',
                    'has_card', 'joint_account', 'age_at_loan', 'district_unemployment'])::DOUBLE
    FROM loan_features
) UNPIVOT INCLUDE NULLS
    (raw_value FOR metric IN (COLUMNS(* EXCLUDE (loan_id, split, is_bad, months_observed, loan_date))))
