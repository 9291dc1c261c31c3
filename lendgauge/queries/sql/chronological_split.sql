-- uses: ingest_loans ingest_accounts
SELECT loan_id, loan_date, row_number() OVER (ORDER BY loan_date, loan_id) AS loan_rank,
       if(loan_rank <= 7 * count(*) OVER () // 10, 'train', 'test') AS split
FROM ingest_loans SEMI JOIN ingest_accounts USING (account_id)
