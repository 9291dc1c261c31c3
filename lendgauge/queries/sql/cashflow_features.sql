-- uses: lookback_window ingest_loans ingest_accounts
-- Here and elsewhere a double is rounded through its decimal text, so that exact halves go away from zero.
WITH totals AS (
    SELECT loan_id, min(trans_date) AS first_trans_date, max(trans_date) AS last_trans_date,
           count(if(k_symbol = 'penalty_interest', 1, NULL)) AS penalty_events,
           count(if(balance < 0, 1, NULL)) AS negative_balance_events,
           (sum(if(trans_type = 'credit', amount, 0)) * 100)::HUGEINT AS cents_in,
           (sum(if(trans_type = 'withdrawal', amount, 0)) * 100)::HUGEINT AS cents_out,
           count(DISTINCT [bank, partner_account]) FILTER (operation = 'transfer_in' AND partner_account IS NOT NULL)
               AS income_sources
    FROM lookback_window
    GROUP BY loan_id
), observed AS (
    SELECT totals.*, (monthly_payment * 100)::HUGEINT AS cents_due,
           greatest(0, least(365, loan_date - open_date)) AS n_days
    FROM totals JOIN ingest_loans USING (loan_id) JOIN ingest_accounts USING (account_id)
)
SELECT loan_id, first_trans_date, last_trans_date,
       round((n_days * 100 / 3044)::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS months_observed,
       penalty_events, negative_balance_events,
       round((cents_in * 3044 / (nullif(n_days, 0) * 10000))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS monthly_inflow,
       income_sources,
       CASE WHEN cents_in > 0 AND n_days > 0
            THEN round((cents_due * n_days * 100 / (cents_in * 3044))::TEXT::DECIMAL(38, 18), 4)::DOUBLE END AS dti,
       CASE WHEN cents_in > 0 THEN round((cents_out / cents_in)::TEXT::DECIMAL(38, 18), 4)::DOUBLE END
           AS spend_to_income
FROM observed
