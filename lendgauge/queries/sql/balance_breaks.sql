-- uses: ingest_transactions
WITH days AS (
    SELECT account_id, trans_date, last(balance ORDER BY trans_id) AS end_balance,
           sum(CASE trans_type WHEN 'credit' THEN amount WHEN 'withdrawal' THEN -amount ELSE 0 END) AS net_flow
    FROM ingest_transactions GROUP BY ALL
)
SELECT today.account_id, today.trans_date, earlier.trans_date AS previous_date, earlier.end_balance AS previous_balance,
       today.net_flow::DECIMAL(22, 2) AS net_flow, today.end_balance,
       (today.end_balance - earlier.end_balance - today.net_flow)::DECIMAL(22, 2) AS unexplained
FROM days AS today
ASOF JOIN days AS earlier ON today.account_id = earlier.account_id AND today.trans_date > earlier.trans_date
WHERE unexplained <> 0
