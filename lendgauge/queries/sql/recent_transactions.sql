-- uses: ingest_loans ingest_transactions
SELECT loan_id, row_number() OVER (PARTITION BY loan_id ORDER BY trans_date DESC, trans_id DESC)::INT AS recency,
       trans_id, trans_date, trans_type, operation, ledger.amount, balance, k_symbol
FROM ingest_loans JOIN ingest_transactions AS ledger USING (account_id)
WHERE loan_date - trans_date >= 8
QUALIFY recency <= 6
