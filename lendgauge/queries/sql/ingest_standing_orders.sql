WITH entries AS (
    SELECT account_id, unnest(standing_orders, recursive := true) FROM raw_accounts
), trimmed AS (
    SELECT order_id, account_id,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (order_id, account_id)), '^[\s\v\xA0]+|[\s\v\xA0]+$', '', 'g'), '')
    FROM entries
), typed AS (
    SELECT * REPLACE (try_cast(regexp_extract(amount, '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(12, 2)) AS amount)
    FROM trimmed
)
SELECT * FROM typed WHERE order_id IS NOT NULL AND amount IS NOT NULL
