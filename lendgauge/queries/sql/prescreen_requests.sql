-- uses: ingest_accounts
SELECT account_id AS loan_id, account_id, DATE '1999-01-01' AS loan_date, 0::DECIMAL(12, 2) AS amount,
       0 AS duration_months, 2000::DECIMAL(12, 2) AS monthly_payment, '' AS status, false AS is_bad
FROM ingest_accounts
