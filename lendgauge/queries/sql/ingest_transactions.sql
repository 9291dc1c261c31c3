WITH trimmed AS (
    SELECT DISTINCT ON (trans_id) trans_id, account_id,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (trans_id, account_id, received_at)),
                                 '^[\s\v\xA0]+|[\s\v\xA0]+$', '', 'g'), '')
    FROM raw_ledger
), typed AS (
    SELECT trans_id, account_id,
           try_strptime('19' || regexp_extract(trans_date, '^[0-9]{6}'), '%Y%m%d')::DATE AS trans_date,
           CASE trans_type WHEN 'PRIJEM' THEN 'credit' WHEN 'VYDAJ' THEN 'withdrawal' WHEN 'VYBER' THEN 'withdrawal'
                           ELSE trans_type END AS trans_type,
           CASE operation WHEN 'VKLAD' THEN 'cash_deposit' WHEN 'PREVOD Z UCTU' THEN 'transfer_in'
                          WHEN 'VYBER' THEN 'cash_withdrawal' WHEN 'VYBER KARTOU' THEN 'card_withdrawal'
                          WHEN 'PREVOD NA UCET' THEN 'transfer_out' ELSE operation END AS operation,
           try_cast(regexp_extract(amount, '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(12, 2)) AS amount,
           try_cast(regexp_extract(balance, '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(12, 2)) AS balance,
           CASE k_symbol WHEN 'POJISTNE' THEN 'insurance' WHEN 'SLUZBY' THEN 'statement_fee'
                         WHEN 'UROK' THEN 'interest' WHEN 'SANKC. UROK' THEN 'penalty_interest'
                         WHEN 'SIPO' THEN 'household' WHEN 'DUCHOD' THEN 'pension' WHEN 'UVER' THEN 'loan_payment'
                         ELSE k_symbol END AS k_symbol,
           bank, nullif(partner_account, '0') AS partner_account
    FROM trimmed
)
SELECT * FROM typed WHERE COLUMNS(['trans_date', 'trans_type', 'amount', 'balance']) IS NOT NULL
