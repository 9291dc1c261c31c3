-- uses: ingest_loans ingest_transactions
SELECT loan_id, trans_id, account_id, trans_date, (loan_date - trans_date)::INT AS days_before,
       trans_type, operation, ledger.amount, balance, k_symbol, bank, partner_account
FROM ingest_loans JOIN ingest_transactions AS ledger USING (account_id)
WHERE days_before BETWEEN 1 AND 365
