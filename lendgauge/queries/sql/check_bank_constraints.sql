-- uses: dataset_profile
WITH violations(rule_kind, target, n_violations) AS (
    SELECT 'reference', 'account.district_id', count(*)
    FROM ingest_accounts ANTI JOIN ingest_districts USING (district_id)
    UNION ALL SELECT 'reference', 'client.district_id', count(*)
              FROM ingest_clients ANTI JOIN ingest_districts USING (district_id)
    UNION ALL SELECT 'reference', 'disposition.client_id', count(*)
              FROM ingest_dispositions ANTI JOIN ingest_clients USING (client_id)
    UNION ALL SELECT 'reference', 'disposition.account_id', count(*)
              FROM ingest_dispositions ANTI JOIN ingest_accounts USING (account_id)
    UNION ALL SELECT 'reference', 'card.disp_id', count(*)
              FROM ingest_cards ANTI JOIN ingest_dispositions USING (disp_id)
    UNION ALL SELECT 'reference', 'loan.account_id', count(*)
              FROM ingest_loans ANTI JOIN ingest_accounts USING (account_id)
    UNION ALL SELECT 'reference', 'standing_order.account_id', count(*)
              FROM ingest_standing_orders ANTI JOIN ingest_accounts USING (account_id)
    UNION ALL SELECT 'reference', 'trans.account_id', count(*)
              FROM ingest_transactions ANTI JOIN ingest_accounts USING (account_id)
    UNION ALL SELECT 'unique', 'loan.account_id', count(*) - count(DISTINCT account_id) FROM ingest_loans
    UNION ALL SELECT 'unique', 'card.card_id', count(*) - count(DISTINCT card_id) FROM ingest_cards
    UNION ALL SELECT 'unique', 'standing_order.order_id', count(*) - count(DISTINCT order_id)
              FROM ingest_standing_orders
    UNION ALL SELECT 'domain', 'account.frequency', count(*) FROM ingest_accounts
              WHERE frequency NOT IN ('monthly', 'weekly', 'after_transaction')
    UNION ALL SELECT 'domain', 'trans.trans_type', count(*) FROM ingest_transactions
              WHERE trans_type NOT IN ('credit', 'withdrawal')
    UNION ALL SELECT 'domain', 'trans.operation', count(*) FROM ingest_transactions
              WHERE operation NOT IN
                  ('cash_deposit', 'transfer_in', 'cash_withdrawal', 'card_withdrawal', 'transfer_out')
    UNION ALL SELECT 'domain', 'disposition.disp_type', count(*) FROM ingest_dispositions
              WHERE disp_type NOT IN ('OWNER', 'DISPONENT')
    UNION ALL SELECT 'domain', 'loan.status', count(*) FROM ingest_loans WHERE status NOT IN ('A', 'B', 'C', 'D')
    UNION ALL SELECT 'one_owner', 'account.account_id', count(*) FROM ingest_accounts
              WHERE account_id NOT IN (
                  SELECT account_id FROM ingest_dispositions WHERE disp_type = 'OWNER' GROUP BY ALL HAVING count(*) = 1)
)
SELECT rule_kind, target, n_rows, n_violations, n_violations = 0 AS ok
FROM violations JOIN dataset_profile ON table_name = split_part(target, '.', 1)
