-- uses: ingest_standing_orders
WITH trimmed AS (
    SELECT account_id, district_id,
           nullif(regexp_replace(COLUMNS(['frequency', 'open_date']), '^[\s\v\xA0]+|[\s\v\xA0]+$', '', 'g'), '')
    FROM raw_accounts
), typed AS (
    SELECT account_id, district_id,
           CASE frequency WHEN 'POPLATEK MESICNE' THEN 'monthly' WHEN 'POPLATEK TYDNE' THEN 'weekly'
                          WHEN 'POPLATEK PO OBRATU' THEN 'after_transaction' ELSE frequency END AS frequency,
           try_strptime('19' || regexp_extract(open_date, '^[0-9]{6}'), '%Y%m%d')::DATE AS open_date
    FROM trimmed
)
SELECT typed.*, count(order_id) AS n_standing_orders, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS standing_order_total
FROM typed LEFT JOIN ingest_standing_orders USING (account_id)
WHERE frequency IS NOT NULL AND open_date IS NOT NULL
GROUP BY ALL
