-- uses: ingest_districts ingest_accounts ingest_clients ingest_dispositions ingest_cards ingest_loans
-- uses: ingest_standing_orders ingest_transactions
SELECT 'trans' AS table_name, count(*) AS n_rows, min(trans_date) AS first_date, max(trans_date) AS last_date
FROM ingest_transactions
UNION ALL SELECT 'loan', count(*), min(loan_date), max(loan_date) FROM ingest_loans
UNION ALL SELECT 'district', count(*), NULL, NULL FROM ingest_districts
UNION ALL SELECT 'account', count(*), NULL, NULL FROM ingest_accounts
UNION ALL SELECT 'client', count(*), NULL, NULL FROM ingest_clients
UNION ALL SELECT 'disposition', count(*), NULL, NULL FROM ingest_dispositions
UNION ALL SELECT 'card', count(*), NULL, NULL FROM ingest_cards
UNION ALL SELECT 'standing_order', count(*), NULL, NULL FROM ingest_standing_orders
